SELECT departure_airport, arrival_airport, count(*) AS flights, count(arrival_lateness_s) AS landed,
    avg((arrival_lateness_s < 900)::INT) AS on_time_share, avg(arrival_lateness_s / 60) AS mean_lateness_min,
    quantile_cont(arrival_lateness_s / 60, 0.9) AS p90_lateness_min
FROM {{latest_reports}}
GROUP BY ALL
