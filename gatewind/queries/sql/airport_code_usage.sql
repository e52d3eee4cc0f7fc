SELECT airport, sum(is_departure)::BIGINT AS departures, sum(1 - is_departure)::BIGINT AS arrivals,
    EXISTS (FROM airports WHERE iata = airport) AS listed
FROM (
    SELECT unnest([departure_airport, arrival_airport]) AS airport, unnest([1, 0]) AS is_departure
    FROM stored_flights
)
WHERE airport IS NOT NULL
GROUP BY airport
