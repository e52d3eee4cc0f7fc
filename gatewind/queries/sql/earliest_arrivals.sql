WITH RECURSIVE legs AS (
    SELECT departure_airport, arrival_airport, epoch_us(departure_time_utc) AS takeoff, arrival_time_utc
    FROM stored_flights
    WHERE arrival_airport IS NOT NULL AND arrival_time_utc > departure_time_utc
        AND departure_time_utc >= TIMESTAMPTZ '2024-09-27 00:00:00+00'
), landings(airport, landed) AS (
    SELECT arrival_airport, arrival_time_utc FROM legs WHERE departure_airport = 'XQH'
    UNION
    SELECT arrival_airport, arrival_time_utc
    FROM landings JOIN legs ON departure_airport = airport AND takeoff >= epoch_us(landed) + 2700000000
)
SELECT airport, min(landed) AS earliest_arrival_utc,
    (epoch_us(min(landed)) - epoch_us(TIMESTAMPTZ '2024-09-27 00:00:00+00')) / 60e6 AS elapsed_min
FROM landings
WHERE airport <> 'XQH'
GROUP BY airport
