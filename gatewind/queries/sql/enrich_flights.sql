SELECT payload_id, flight_index, departure_airport, arrival_airport, departure_time_local, arrival_time_local,
    at_departure.weather_time AS departure_weather_time, at_departure.temp_c AS departure_temp_c,
    at_departure.humidity AS departure_humidity, at_departure.precip_mm AS departure_precip_mm,
    at_departure.wind_kph AS departure_wind_kph, at_departure.vis_km AS departure_vis_km,
    at_departure.gust_kph AS departure_gust_kph, at_departure.condition_text AS departure_condition_text,
    at_departure.condition_code AS departure_condition_code,
    at_arrival.weather_time AS arrival_weather_time, at_arrival.temp_c AS arrival_temp_c,
    at_arrival.humidity AS arrival_humidity, at_arrival.precip_mm AS arrival_precip_mm,
    at_arrival.wind_kph AS arrival_wind_kph, at_arrival.vis_km AS arrival_vis_km,
    at_arrival.gust_kph AS arrival_gust_kph, at_arrival.condition_text AS arrival_condition_text,
    at_arrival.condition_code AS arrival_condition_code
FROM {{enriched_reports}}
