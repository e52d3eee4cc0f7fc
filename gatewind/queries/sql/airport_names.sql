-- The name of each code: that of its last record.
SELECT iata, airport_name FROM airports QUALIFY row_number() OVER (PARTITION BY iata ORDER BY row_no DESC) = 1
