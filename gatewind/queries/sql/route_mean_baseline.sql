WITH past AS {{history}}, routes AS (
    SELECT departure_airport, arrival_airport, avg(delay_s) AS route_mean FROM past GROUP BY ALL
), estimated AS (
    SELECT *, coalesce(route_mean, (SELECT avg(delay_s) FROM past)) AS estimate
    FROM {{recent}} LEFT JOIN routes USING (departure_airport, arrival_airport)
)
SELECT record_id, if(route_mean IS NULL, 'overall', 'route') AS basis, if(estimate < 0, 0, estimate) AS predicted_s,
    delay_s AS actual_s
FROM estimated
