-- Every stored flight with its 22 features, also as the lists `categories` and `numbers`.
WITH raw AS (
    SELECT record_id, flight_number, departure_time_local, arrival_time_local, delay_s, departure_airport,
        arrival_airport,
        departure_weather.condition_text AS departure_condition, arrival_weather.condition_text AS arrival_condition,
        departure_weather.temp_c AS departure_temp_c, departure_weather.humidity AS departure_humidity,
        departure_weather.precip_mm AS departure_precip_mm, departure_weather.wind_kph AS departure_wind_kph,
        departure_weather.vis_km AS departure_vis_km, departure_weather.gust_kph AS departure_gust_kph,
        arrival_weather.temp_c AS arrival_temp_c, arrival_weather.humidity AS arrival_humidity,
        arrival_weather.precip_mm AS arrival_precip_mm, arrival_weather.wind_kph AS arrival_wind_kph,
        arrival_weather.vis_km AS arrival_vis_km, arrival_weather.gust_kph AS arrival_gust_kph
    FROM {{flights_with_minutes}}
), cleaned AS (
    SELECT COLUMNS('^(record_id|flight_number|.*_local|delay_s|.*_airport|.*_condition)$'),
        if(isfinite(COLUMNS('^.*_(?:c|humidity|mm|kph|km)$')), COLUMNS('^.*_(?:c|humidity|mm|kph|km)$'), NULL) AS '\0',
        hour(departure_time_local)::INT AS departure_hour, hour(arrival_time_local)::INT AS arrival_hour,
        (isodow(departure_time_local) - 1)::INT AS departure_day_of_week,
        (isodow(arrival_time_local) - 1)::INT AS arrival_day_of_week,
        month(departure_time_local)::INT AS departure_month, month(arrival_time_local)::INT AS arrival_month
    FROM raw
)
SELECT *, departure_time_local < TIMESTAMP '2024-09-27' AS is_history,
    [departure_airport, arrival_airport, departure_condition, arrival_condition] AS categories,
    list_value(*COLUMNS('_(c|humidity|mm|kph|km|hour|week|month)$'))::DOUBLE[] AS numbers
FROM cleaned
