SELECT side, measure, floor(reading / width) * width AS band_start, count(*) AS points,
    avg(delay_min) AS mean_delay_min, median(delay_min) AS median_delay_min, max(delay_min) AS max_delay_min
FROM (
    SELECT *, CASE WHEN measure = 'temp_c' THEN 5 WHEN measure IN ('precip_mm', 'vis_km') THEN 1 ELSE 10 END AS width
    FROM {{weather_delay_points}}
)
GROUP BY ALL
