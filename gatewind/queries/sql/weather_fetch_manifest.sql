WITH needed AS (
    SELECT unnest([departure_airport, arrival_airport]) AS airport, departure_time_local::DATE AS requested_day
    FROM {{normalize_flights}}
)
SELECT airport, requested_day, count(*) AS lookups,
    (SELECT count(*) FROM weather_payloads w WHERE w.airport = n.airport AND w.requested_day = n.requested_day)
        AS responses,
    EXISTS (FROM {{readable_hours}} h WHERE h.airport = n.airport AND h.requested_day = n.requested_day) AS available
FROM needed n
GROUP BY airport, requested_day
