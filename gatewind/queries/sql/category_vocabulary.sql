SELECT (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS indicator_position,
    ['DepartureAirport', 'ArrivalAirport', 'DepartureCondition', 'ArrivalCondition'][place] AS feature,
    category, feature || '_' || coalesce(category, 'None') AS indicator_name, count(*) AS flights
FROM (
    SELECT unnest(categories) AS category, generate_subscripts(categories, 1) AS place
    FROM {{flight_features}} WHERE is_history
)
GROUP BY place, category
