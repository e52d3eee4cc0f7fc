WITH timed AS (
    SELECT *, try(departure_time_local + to_microseconds((delay_s * 1e6)::BIGINT)) AS due FROM {{flights_with_minutes}}
)
SELECT record_id,
    if(year(scheduled_departure_local) BETWEEN 1 AND 9999, scheduled_departure_local, NULL)
        AS scheduled_departure_local,
    CASE WHEN delay_s = 0 THEN arrival_time_local WHEN year(due) BETWEEN 1 AND 9999 THEN due END
        AS scheduled_arrival_local,
    delay_s <> 0 AS landed,
    lateness_s AS departure_lateness_s,
    if(landed, (epoch_us(arrival_time_local) - epoch_us(scheduled_arrival_local)) / 1e6, NULL) AS arrival_lateness_s
FROM timed
