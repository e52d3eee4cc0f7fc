SELECT coalesce(strftime(s.departure_time_local, '%Y-%m-%d'), 'undated') AS departure_day,
    count(*) AS flights,
    count(*) FILTER (s.departure_airport IS NULL OR s.arrival_airport IS NULL) AS no_airport,
    count(*) - count(departure_weather.time_local) AS no_departure_weather,
    count(*) - count(arrival_weather.time_local) AS no_arrival_weather,
    count(*) FILTER (abs(epoch_us(arrival_weather.time_local) - epoch_us(s.arrival_time_local)) > 3600e6)
        AS stale_arrival_weather,
    count(*) - count(s.delay_s) AS no_label,
    count(*) FILTER (s.delay_s = 0) AS zero_label,
    count(s.delay_s) FILTER (list_count(numbers) = 18) AS trainable
FROM {{flights_with_minutes}} s JOIN {{flight_features}} USING (record_id)
GROUP BY ALL
