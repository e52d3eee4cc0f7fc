SELECT id AS record_id, * EXCLUDE (kind, id) FROM {{encoded_rows}} WHERE kind = 'flight'
