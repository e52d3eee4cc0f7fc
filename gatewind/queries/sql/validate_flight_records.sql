SELECT payload_id, flight_index, flight_number, departure_airport, arrival_airport, reject_reason
FROM {{flight_records}}
