WITH ends AS (
    SELECT payload_id, flight_index, unnest(['departure', 'arrival']) AS side,
        unnest([departure_airport, arrival_airport]) AS code,
        unnest([actual_departure_local, actual_arrival_local]) AS actual,
        unnest([departure_lateness_s, arrival_lateness_s]) / 60 AS lateness_min
    FROM {{latest_reports}}
), matched AS (
    SELECT side, condition_text, lateness_min
    FROM ends e JOIN {{weather_hours}} h ON h.airport = code AND requested_day = actual::DATE
    QUALIFY row_number() OVER (PARTITION BY e.payload_id, flight_index, side
                               ORDER BY abs(epoch(weather_time) - epoch(actual)), weather_time) = 1
)
SELECT side, condition_text, count(*) AS flights, count(*) FILTER (lateness_min >= 15) AS late_flights,
    avg(lateness_min) AS mean_lateness_min
FROM matched
GROUP BY ALL
