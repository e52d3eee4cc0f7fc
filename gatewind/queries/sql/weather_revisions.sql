WITH numbered AS MATERIALIZED (
    SELECT *, (temp_c, humidity, precip_mm, wind_kph, vis_km, gust_kph, condition_text, condition_code) AS readings,
        dense_rank() OVER (PARTITION BY airport, requested_day ORDER BY fetched_at, payload_id) AS fetch_no,
        count(DISTINCT payload_id) OVER (PARTITION BY airport, requested_day) AS fetches
    FROM {{listed_hours}}
)
SELECT airport, requested_day, fetches, count(*) AS hours,
    count(*) FILTER (earliest.readings IS DISTINCT FROM latest.readings) AS changed_hours,
    max(abs(latest.temp_c - earliest.temp_c)) AS max_temp_c_change,
    max(abs(latest.precip_mm - earliest.precip_mm)) AS max_precip_mm_change
FROM (FROM numbered WHERE fetch_no = 1) earliest
FULL JOIN (FROM numbered WHERE fetch_no = fetches) latest USING (airport, requested_day, fetches, weather_time)
WHERE fetches > 1
GROUP BY ALL
