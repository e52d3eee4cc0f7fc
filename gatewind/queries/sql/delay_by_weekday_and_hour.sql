SELECT departure_airport, (isodow(departure_time_local) - 1)::INT AS day_of_week,
    hour(departure_time_local)::INT AS hour_of_day, count(*) AS flights, avg(delay_min) AS mean_delay_min,
    avg(lateness_min) AS mean_departure_lateness_min
FROM {{history}}
WHERE departure_airport IS NOT NULL
GROUP BY ALL
