-- Twelve rows per history flight: its reading, possibly null, for each end and measure.
SELECT record_id, side, measure, reading, delay_s
FROM (
    SELECT *, unnest(numbers) AS reading, generate_subscripts(numbers, 1) AS place
    FROM {{flight_features}} WHERE is_history
)
JOIN {{scatter_series}} USING (place)
