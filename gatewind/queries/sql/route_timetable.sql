SELECT departure_airport, arrival_airport, departure_date, string_agg(clock, ',' ORDER BY clock) AS departure_times,
    count(*)::INT AS time_count
FROM (
    SELECT DISTINCT departure_airport, arrival_airport, departure_time_local::DATE AS departure_date,
        strftime(departure_time_local, '%H:%M:%S') AS clock
    FROM {{recent}}
)
WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
GROUP BY ALL
