WITH errors AS (
    SELECT run_id, record_id, abs(error_min) AS miss FROM {{prediction_comparisons}} WHERE error_min IS NOT NULL
), shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.miss AS miss_a, b.miss AS miss_b
    FROM errors a JOIN errors b USING (record_id)
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(miss_a) AS shared_flights, avg(miss_a) AS mae_a,
    avg(miss_b) AS mae_b,
    count(*) FILTER (miss_b - miss_a > 1e-6) AS wins_a, count(*) FILTER (miss_a - miss_b > 1e-6) AS wins_b
FROM model_runs a
JOIN model_runs b ON a.run_id < b.run_id
LEFT JOIN shared ON shared.run_a = a.run_id AND shared.run_b = b.run_id
GROUP BY a.run_id, b.run_id
