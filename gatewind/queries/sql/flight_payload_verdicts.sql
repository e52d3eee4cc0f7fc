-- Every flight response with its verdict and, if it is usable, the list of its flights.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) -> '$.FlightStatusResource.Flights.Flight' AS content
    FROM flight_payloads
), judged AS (
    SELECT *,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
             WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
             WHEN NOT json_valid(body) THEN 'bad_json'
             WHEN content IS NULL OR json_type(content) = 'NULL' THEN 'no_envelope'
             WHEN json_type(content) NOT IN ('OBJECT', 'ARRAY') THEN 'bad_flight'
             ELSE 'ok' END AS verdict
    FROM parsed
)
SELECT payload_id, airport, requested_at, fetched_at, verdict,
    CASE WHEN verdict <> 'ok' THEN NULL
         WHEN json_type(content) = 'OBJECT' THEN [content]
         ELSE json_extract(content, '$[*]') END AS flights,
    len(flights)::INT AS flight_count
FROM judged
