"""Input table schemas and column groups shared across the library.

``timestamp`` is always a UTC instant and ``timestamp_ntz`` an airport's local time. Strings are never normalised:
case, whitespace and accents are significant.
"""

SIDES = ("departure", "arrival")
WEATHER_METRICS = ("temp_c", "humidity", "precip_mm", "wind_kph", "vis_km", "gust_kph")

ROUTE_KEY = ("departure_airport", "arrival_airport")
FLIGHT_KEY = ("flight_number", *ROUTE_KEY, "scheduled_departure_local")
AIRPORT_DAY_KEY = ("airport", "requested_day")

# The default label for all charts and models, in seconds. Despite its name, it is the scheduled local arrival
# minus the effective local departure. The actual delay is in the store's ``arrival_lateness_s`` column.
STORED_DELAY_COLUMN = "arrival_delay_duration"

WEATHER = """struct<
    time_local: timestamp_ntz, temp_c: double, humidity: int, precip_mm: double, wind_kph: double,
    condition_text: string, condition_code: int, vis_km: double, gust_kph: double>"""

STORED_FLIGHTS = f"""
    record_id bigint, inserted_at timestamp, flight_number string,
    departure_airport string, departure_time_local timestamp_ntz, departure_time_utc timestamp,
    departure_delay_duration double, departure_weather {WEATHER},
    arrival_airport string, arrival_time_local timestamp_ntz, arrival_time_utc timestamp,
    arrival_delay_duration double, arrival_weather {WEATHER},
    aircraft_code string, source_tag string"""

FLIGHT_PAYLOADS = """
    payload_id bigint, airport string, requested_at timestamp_ntz, fetched_at timestamp,
    http_status int, body string"""

WEATHER_PAYLOADS = """
    payload_id bigint, airport string, requested_day date, fetched_at timestamp,
    http_status int, body string"""

FLIGHT_DOCUMENTS = "document_id bigint, body string"

PREDICTION_REQUESTS = "request_id bigint, received_at timestamp, body string"

HOLDOUT_PREDICTIONS = "record_id bigint, run_id string, raw_prediction double"

MODEL_RUNS = (
    "run_id string, model_type string, model_version bigint, started_at timestamp"
)

AIRPORTS = """
    row_no bigint, iata string, airport_name string, city string, country string,
    latitude double, longitude double"""

POLLED_AIRPORTS = "list_no bigint, airport string"
