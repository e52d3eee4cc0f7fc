SELECT 'history' AS period, row_no, iata, airport_name FROM airports
    WHERE iata IN (SELECT departure_airport FROM {{history}})
UNION ALL
SELECT 'recent', row_no, iata, airport_name FROM airports WHERE iata IN (SELECT departure_airport FROM {{recent}})
