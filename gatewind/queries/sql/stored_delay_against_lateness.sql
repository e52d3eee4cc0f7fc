SELECT departure_airport, arrival_airport, count(*) AS landed, avg(arrival_delay_duration / 60) AS mean_delay_min,
    avg(arrival_lateness_s / 60) AS mean_lateness_min,
    if(count(DISTINCT arrival_delay_duration) > 1 AND count(DISTINCT arrival_lateness_s) > 1,
       corr(arrival_delay_duration, arrival_lateness_s), NULL) AS correlation
FROM {{latest_reports}}
WHERE arrival_lateness_s IS NOT NULL
GROUP BY ALL
