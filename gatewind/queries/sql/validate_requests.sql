SELECT request_id, bad_fields = '' AS is_valid, bad_fields,
    categories[1] AS departure_airport, categories[2] AS arrival_airport,
    categories[3] AS departure_condition, categories[4] AS arrival_condition,
    numbers[1] AS departure_temp_c, numbers[2]::INT AS departure_humidity, numbers[3] AS departure_precip_mm,
    numbers[4] AS departure_wind_kph, numbers[5] AS departure_vis_km, numbers[6] AS departure_gust_kph,
    numbers[7] AS arrival_temp_c, numbers[8]::INT AS arrival_humidity, numbers[9] AS arrival_precip_mm,
    numbers[10] AS arrival_wind_kph, numbers[11] AS arrival_vis_km, numbers[12] AS arrival_gust_kph,
    numbers[13]::INT AS departure_hour, numbers[14]::INT AS arrival_hour,
    numbers[15]::INT AS departure_day_of_week, numbers[16]::INT AS arrival_day_of_week,
    numbers[17]::INT AS departure_month, numbers[18]::INT AS arrival_month
FROM {{checked_requests}}
