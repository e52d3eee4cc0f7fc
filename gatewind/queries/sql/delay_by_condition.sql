SELECT side, condition_text, count(*) AS flights, avg(delay_min) AS mean_delay_min
FROM (
    SELECT delay_min, unnest(['departure', 'arrival']) AS side,
        unnest([departure_weather.condition_text, arrival_weather.condition_text]) AS condition_text
    FROM {{history}}
)
WHERE condition_text IS NOT NULL
GROUP BY ALL
