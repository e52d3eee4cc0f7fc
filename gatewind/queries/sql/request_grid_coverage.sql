WITH grid AS (
    SELECT DISTINCT airport,
        unnest(generate_series(DATE '2024-10-03', DATE '2024-10-06', INTERVAL 1 DAY))::DATE AS request_day
    FROM polled_airports
)
SELECT g.airport, request_day, strftime(request_day, '%Y-%m-%dT00:00') AS request_text,
    count(payload_id) AS responses, count(*) FILTER (verdict = 'ok') AS usable_responses,
    coalesce(sum(flight_count), 0)::BIGINT AS flights,
    CASE WHEN responses = 0 THEN 'missing' WHEN usable_responses = 0 THEN 'failed' ELSE 'covered' END AS state
FROM grid g LEFT JOIN {{flight_payload_verdicts}} p ON p.airport = g.airport AND requested_at::DATE = request_day
GROUP BY g.airport, request_day
