SELECT record_id, unnest(range(1, 8))::INT AS line_no,
    unnest(['temp_c', 'humidity', 'precip_mm', 'wind_kph', 'vis_km', 'gust_kph', 'condition']) AS measure,
    unnest(numbers[1:6]) AS departure_value, unnest(numbers[7:12]) AS arrival_value,
    unnest([NULL, NULL, NULL, NULL, NULL, NULL, departure_condition]) AS departure_text,
    unnest([NULL, NULL, NULL, NULL, NULL, NULL, arrival_condition]) AS arrival_text
FROM {{flight_features}}
WHERE NOT is_history
