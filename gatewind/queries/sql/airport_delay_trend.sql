SELECT DISTINCT arrival_airport, departure_time_local::DATE AS departure_date,
    count(*) OVER (days RANGE CURRENT ROW) AS flights,
    sum(delay_s) OVER (days RANGE CURRENT ROW) / flights / 60 AS mean_delay_min,
    count(*) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS week_flights,
    sum(delay_s) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) / week_flights / 60 AS week_mean_min,
    avg(delay_s) OVER (days RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) / 60
        AS previous_week_mean_min
FROM {{flights_with_minutes}}
WHERE arrival_airport IS NOT NULL AND departure_time_local IS NOT NULL AND delay_s IS NOT NULL
WINDOW days AS (PARTITION BY arrival_airport ORDER BY departure_time_local::DATE)
