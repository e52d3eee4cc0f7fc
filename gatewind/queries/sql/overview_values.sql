-- Every value of the overview's fifteen columns over history, and one null for each.
WITH named AS (
    SELECT side || '_' || measure AS column_name, place FROM {{scatter_series}}
    UNION ALL VALUES ('arrival_delay_min', 13), ('departure_time_local', 14), ('arrival_time_local', 15)
), listed AS (
    SELECT numbers[1:12] || [delay_s / 60, epoch(departure_time_local), epoch(arrival_time_local)] AS items
    FROM {{flight_features}}
    WHERE is_history
)
SELECT column_name, value
FROM named LEFT JOIN (SELECT unnest(items) AS value, generate_subscripts(items, 1) AS place FROM listed) USING (place)
