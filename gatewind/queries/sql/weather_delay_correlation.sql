WITH lines AS (
    SELECT unnest(['arrival_delay', 'departure_lateness']) AS target, side, measure FROM {{scatter_series}}
), observed AS (
    SELECT unnest(['arrival_delay', 'departure_lateness']) AS target, side, measure, reading AS x,
        unnest([delay_min, lateness_min]) AS y
    FROM {{history_readings}} JOIN {{history}} USING (record_id)
)
SELECT target, side, measure, count(x) AS points,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM lines LEFT JOIN (FROM observed WHERE x IS NOT NULL AND y IS NOT NULL) USING (target, side, measure)
GROUP BY ALL
