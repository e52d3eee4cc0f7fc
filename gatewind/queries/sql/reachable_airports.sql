SELECT DISTINCT departure_airport, row_no, iata, airport_name
FROM {{recent}} JOIN airports ON iata = arrival_airport
WHERE departure_airport IS NOT NULL
