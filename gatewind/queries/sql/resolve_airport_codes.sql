SELECT period, airport_name, first(iata ORDER BY row_no) AS iata, count(DISTINCT iata) AS codes
FROM {{served_airports}}
WHERE airport_name IS NOT NULL
GROUP BY ALL
