WITH merged AS (
    SELECT *, CASE WHEN isfinite(arrival_delay_duration) THEN arrival_delay_duration / 60 END AS delay_min
    FROM {{upsert_flight_status}}
)
SELECT departure_airport, departure_time_local::DATE AS departure_date, count(*) AS flights, count(delay_min) AS delays,
    avg(delay_min) AS mean_delay_min, max(delay_min) AS max_delay_min
FROM merged
WHERE departure_airport IS NOT NULL AND departure_time_local IS NOT NULL
GROUP BY ALL
