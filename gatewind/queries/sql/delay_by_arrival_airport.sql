SELECT arrival_airport, airport_name, count(*) AS flights, avg(delay_min) AS mean_delay_min
FROM {{history}} LEFT JOIN {{airport_names}} ON iata = arrival_airport
WHERE arrival_airport IS NOT NULL
GROUP BY ALL
