-- Every listed hour with a readable time, in the first day of every successful weather response.
WITH days AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.forecast.forecastday[0].hour[*]') AS hours
    FROM weather_payloads
    WHERE http_status < 400
), listed AS (
    SELECT payload_id, airport, requested_day, fetched_at, unnest(hours) AS item, generate_subscripts(hours, 1) AS place
    FROM days
)
SELECT *, try_strptime(item ->> 'time', ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS weather_time
FROM listed
WHERE regexp_full_match(item ->> 'time', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d(:[0-5]\d)?') AND weather_time IS NOT NULL
