SELECT feature, (place - 1)::INT AS feature_no, count(value) AS value_count,
    count(record_id) - count(value) AS missing_count, min(value) AS min_value, max(value) AS max_value
FROM {{numeric_features}}
LEFT JOIN (
    SELECT record_id, unnest(numbers) AS value, generate_subscripts(numbers, 1) AS place
    FROM {{flight_features}} WHERE is_history
) USING (place)
GROUP BY feature, place
