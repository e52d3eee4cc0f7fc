-- History flights and valid requests, scaled and indexed as history teaches.
WITH inputs AS (
    SELECT 'flight' AS kind, record_id AS id, categories, numbers, delay_s FROM {{flight_features}} WHERE is_history
    UNION ALL
    SELECT 'request', request_id, categories, numbers, NULL FROM {{checked_requests}} WHERE bad_fields = ''
), vocabulary AS MATERIALIZED {{category_vocabulary}}, ranged AS (
    SELECT *, (SELECT list([min_value, max_value] ORDER BY feature_no) FROM {{feature_ranges}}) AS ranges FROM inputs
), scaled AS (
    SELECT *, list_transform(numbers, lambda x, place:
        (x - ranges[place][1]) / coalesce(nullif(ranges[place][2] - ranges[place][1], 0), 1)) AS s
    FROM ranged
)
SELECT kind, id, s[1] AS departure_temp_c, s[2] AS departure_humidity, s[3] AS departure_precip_mm,
    s[4] AS departure_wind_kph, s[5] AS departure_vis_km, s[6] AS departure_gust_kph,
    s[7] AS arrival_temp_c, s[8] AS arrival_humidity, s[9] AS arrival_precip_mm,
    s[10] AS arrival_wind_kph, s[11] AS arrival_vis_km, s[12] AS arrival_gust_kph,
    s[13] AS departure_hour, s[14] AS arrival_hour, s[15] AS departure_day_of_week, s[16] AS arrival_day_of_week,
    s[17] AS departure_month, s[18] AS arrival_month,
    a.indicator_position AS departure_airport_position, b.indicator_position AS arrival_airport_position,
    c.indicator_position AS departure_condition_position, d.indicator_position AS arrival_condition_position,
    delay_s AS label_s
FROM scaled
LEFT JOIN vocabulary a ON a.feature = 'DepartureAirport' AND a.category IS NOT DISTINCT FROM categories[1]
LEFT JOIN vocabulary b ON b.feature = 'ArrivalAirport' AND b.category IS NOT DISTINCT FROM categories[2]
LEFT JOIN vocabulary c ON c.feature = 'DepartureCondition' AND c.category IS NOT DISTINCT FROM categories[3]
LEFT JOIN vocabulary d ON d.feature = 'ArrivalCondition' AND d.category IS NOT DISTINCT FROM categories[4]
