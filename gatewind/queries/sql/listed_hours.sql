-- The typed hours of every usable weather response. Of two with the same time the first listed counts.
WITH converted AS (
    SELECT *, list_transform(
        json_extract(item, ['$.temp_c', '$.humidity', '$.precip_mm', '$.wind_kph', '$.vis_km', '$.gust_kph',
                            '$.condition.code']),
        lambda value: if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL))
            AS numbers
    FROM {{readable_hours}}
    QUALIFY row_number() OVER (PARTITION BY payload_id, weather_time ORDER BY place) = 1
)
SELECT airport, requested_day, weather_time, numbers[1] AS temp_c,
    if(numbers[2] = floor(numbers[2]), try_cast(numbers[2] AS INT), NULL) AS humidity,
    numbers[3] AS precip_mm, numbers[4] AS wind_kph, numbers[5] AS vis_km, numbers[6] AS gust_kph,
    coalesce(item ->> '$.condition.text', 'N/A') AS condition_text,
    if(numbers[7] = floor(numbers[7]), try_cast(numbers[7] AS INT), NULL) AS condition_code,
    payload_id, fetched_at
FROM converted
