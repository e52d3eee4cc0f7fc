WITH bars AS (
    SELECT unnest(['departure_airport', 'arrival_airport', 'departure_condition', 'arrival_condition']) AS chart,
        unnest([departure_airport, arrival_airport, departure_weather.condition_text, arrival_weather.condition_text])
            AS group_key,
        arrival_lateness_s / 60 AS minutes
    FROM {{history}} JOIN {{recover_true_lateness}} USING (record_id)
)
SELECT chart, group_key, if(chart LIKE '%airport', airport_name, group_key) AS label,
    count(*) AS flights, count(minutes) AS measured_flights, avg(minutes) AS mean_lateness_min
FROM bars LEFT JOIN {{airport_names}} ON iata = group_key
WHERE group_key IS NOT NULL
GROUP BY ALL
