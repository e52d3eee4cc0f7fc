SELECT id AS request_id, * EXCLUDE (kind, id, label_s) FROM {{encoded_rows}} WHERE kind = 'request'
