-- The twelve pairs of end and measure, by their place among the numeric features.
SELECT place, if(place <= 6, 'departure', 'arrival') AS side,
    ['temp_c', 'humidity', 'precip_mm', 'wind_kph', 'vis_km', 'gust_kph'][(place - 1) % 6 + 1] AS measure
FROM range(1, 13) AS places(place)
