SELECT * EXCLUDE (fetched_at)
FROM {{listed_hours}}
QUALIFY rank() OVER (PARTITION BY airport, requested_day ORDER BY fetched_at DESC, payload_id DESC) = 1
