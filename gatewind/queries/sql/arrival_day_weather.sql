SELECT payload_id, flight_index, arrival_airport, arrival_time_local,
    arrival_time_local::DATE <> departure_time_local::DATE AS other_day,
    on_arrival_day.* EXCLUDE (airport, requested_day, payload_id),
    abs(date_diff('second', on_arrival_day.weather_time, arrival_time_local)) AS gap_s,
    abs(date_diff('second', at_arrival.weather_time, arrival_time_local)) AS departure_day_gap_s
FROM {{enriched_reports}}
