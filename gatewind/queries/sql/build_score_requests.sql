SELECT record_id, COLUMNS('_(airport|condition|c|humidity|mm|kph|km|hour|week|month)$'),
    list_count(categories) + list_count(numbers) = 22 AS is_complete
FROM {{flight_features}}
WHERE NOT is_history
