SELECT record_id, side, measure, reading, delay_s / 60 AS delay_min
FROM {{history_readings}}
WHERE reading IS NOT NULL AND delay_s IS NOT NULL
