WITH days AS (
    SELECT airport, requested_day, count(*)::INT AS hour_count, sum(precip_mm) AS total_precip_mm,
        max(gust_kph) AS max_gust_kph, min(vis_km) AS min_vis_km
    FROM {{weather_hours}}
    GROUP BY ALL
)
SELECT days.*, count(record_id) AS departures, count(*) FILTER (lateness_min >= 15) AS late_departures,
    avg(lateness_min) AS mean_lateness_min
FROM days LEFT JOIN {{flights_with_minutes}}
    ON departure_airport = airport AND departure_time_local::DATE = requested_day
GROUP BY ALL
