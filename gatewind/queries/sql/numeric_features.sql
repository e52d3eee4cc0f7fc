-- The names of the 18 numeric features in requests, by their place from 1.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'DepartureTempC', 'DepartureHumidity', 'DeparturePrecipMM', 'DepartureWindKPH', 'DepartureVisKM',
    'DepartureGustKPH',
    'ArrivalTempC', 'ArrivalHumidity', 'ArrivalPrecipMM', 'ArrivalWindKPH', 'ArrivalVisKM', 'ArrivalGustKPH',
    'DepartureHour', 'ArrivalHour', 'DepartureDayOfWeek', 'ArrivalDayOfWeek',
    'DepartureMonth', 'ArrivalMonth'] AS names)
