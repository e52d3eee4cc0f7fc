-- The well-formed flights with their derived times, and the request that brought them.
SELECT payload_id, flight_index, flight_number, aircraft_code, departure_airport, arrival_airport,
    coalesce(times[5], times[1]) AS departure_time_local,
    coalesce(times[6], times[2]) AS arrival_time_local,
    make_timestamptz(epoch_us(coalesce(times[7], times[3]))) AS departure_time_utc,
    make_timestamptz(epoch_us(coalesce(times[8], times[4]))) AS arrival_time_utc,
    coalesce(epoch(times[1]) - epoch(times[5]), 0) AS departure_delay_duration,
    if(times[6] IS NULL, 0, epoch(times[2]) - epoch(departure_time_local)) AS arrival_delay_duration,
    times[1] AS scheduled_departure_local,
    epoch(times[5]) - epoch(times[1]) AS departure_lateness_s,
    epoch(times[6]) - epoch(times[2]) AS arrival_lateness_s,
    times[5] AS actual_departure_local, times[6] AS actual_arrival_local, times[2] AS scheduled_arrival_local,
    airport, requested_at, fetched_at
FROM {{flight_records}}
WHERE reject_reason IS NULL
