WITH RECURSIVE routes AS (
    SELECT DISTINCT departure_airport, arrival_airport FROM stored_flights WHERE departure_airport <> arrival_airport
), chains(origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT departure_airport, arrival_airport, 1, arrival_airport
    FROM routes WHERE departure_airport IN (SELECT airport FROM polled_airports)
    UNION ALL
    SELECT c.origin, arrival_airport, min(legs) + 1, min(first_stop)
    FROM chains c JOIN routes ON departure_airport = c.destination
    WHERE arrival_airport <> c.origin
        AND NOT EXISTS (FROM recurring.chains k WHERE k.origin = c.origin AND k.destination = arrival_airport)
    GROUP BY c.origin, arrival_airport
)
SELECT * FROM chains
