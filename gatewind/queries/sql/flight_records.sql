-- Every flight of the usable responses. Times 1 to 4 are scheduled and 5 to 8 actual, each in the order
-- departure local, arrival local, departure UTC, arrival UTC.
WITH elements AS (
    SELECT payload_id, airport, requested_at, fetched_at, unnest(flights) AS flight,
        (generate_subscripts(flights, 1) - 1)::INT AS flight_index
    FROM {{flight_payload_verdicts}}
), fields AS (
    SELECT * EXCLUDE (flight),
        flight ->> '$.MarketingCarrier.FlightNumber' AS flight_number,
        flight ->> '$.Equipment.AircraftCode' AS aircraft_code,
        flight ->> '$.Departure.AirportCode' AS departure_airport,
        flight ->> '$.Arrival.AirportCode' AS arrival_airport,
        json_extract_string(flight, [
            '$.Departure.ScheduledTimeLocal.DateTime', '$.Arrival.ScheduledTimeLocal.DateTime',
            '$.Departure.ScheduledTimeUTC.DateTime', '$.Arrival.ScheduledTimeUTC.DateTime',
            '$.Departure.ActualTimeLocal.DateTime', '$.Arrival.ActualTimeLocal.DateTime',
            '$.Departure.ActualTimeUTC.DateTime', '$.Arrival.ActualTimeUTC.DateTime']) AS texts
    FROM elements
), typed AS (
    SELECT *, list_transform(texts, lambda text, place: if(
        regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?'
            || if(place IN (3, 4, 7, 8), 'Z', '')),
        try_strptime(rtrim(text, 'Z'), ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']), NULL)) AS times
    FROM fields
)
SELECT *,
    CASE WHEN list_count([flight_number, aircraft_code, departure_airport, arrival_airport] || texts[1:4]) < 8
             THEN 'missing_field'
         WHEN list_count(times) < list_count(texts) THEN 'bad_time' END AS reject_reason
FROM typed
