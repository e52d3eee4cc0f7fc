WITH routes AS (
    SELECT departure_airport, arrival_airport, count(*) AS flights, sum(delay_s) / count(*) / 60 AS mean_delay_min
    FROM {{history}}
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND delay_s IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT departure_airport,
    row_number() OVER (PARTITION BY departure_airport ORDER BY mean_delay_min DESC, arrival_airport)::INT AS place,
    arrival_airport, airport_name AS arrival_name, flights, mean_delay_min
FROM routes LEFT JOIN {{airport_names}} ON iata = arrival_airport
QUALIFY place <= 3
