WITH observed AS (
    SELECT 1 AS past, unnest(numbers) AS value, generate_subscripts(numbers, 1) AS place
    FROM {{flight_features}} WHERE is_history
    UNION ALL
    SELECT 0, unnest(numbers), generate_subscripts(numbers, 1) FROM {{checked_requests}} WHERE bad_fields = ''
), compared AS (
    SELECT *,
        value NOT BETWEEN min(if(past = 1, value, NULL)) OVER whole
            AND max(if(past = 1, value, NULL)) OVER whole AS outside,
        sum(past) OVER (whole ORDER BY value) / nullif(sum(past) OVER whole, 0)
            - sum(1 - past) OVER (whole ORDER BY value) / nullif(sum(1 - past) OVER whole, 0) AS gap
    FROM observed
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY place)
)
SELECT feature, count(*) FILTER (past = 1) AS history_count, count(*) FILTER (past = 0) AS request_count,
    avg(value) FILTER (past = 1) AS history_mean, avg(value) FILTER (past = 0) AS request_mean,
    avg(outside::INT) FILTER (past = 0) AS outside_share, max(abs(gap)) AS ks_distance
FROM {{numeric_features}} LEFT JOIN compared USING (place)
GROUP BY feature
