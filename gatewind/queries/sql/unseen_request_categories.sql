SELECT feature, category, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT received_at, unnest(category_names) AS feature, unnest(categories) AS category
    FROM {{checked_requests}} WHERE bad_fields = ''
)
ANTI JOIN {{category_vocabulary}} USING (feature, category)
GROUP BY ALL
