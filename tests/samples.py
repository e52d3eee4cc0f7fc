"""Builders for small test inputs. All flights, responses and requests, including the corrupted ones, are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewind.models.features import FEATURES
from gatewind.sources.tables import TABLE_SCHEMAS

READINGS = {
    "temp_c": 12.5,
    "humidity": 60,
    "precip_mm": 0.0,
    "wind_kph": 9.0,
    "vis_km": 10.0,
    "gust_kph": 14.0,
}


def local(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table. Missing values are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _flight_endpoint_json(airport: str, scheduled: str, actual: str | None) -> dict:
    times = {"Scheduled": scheduled} | ({"Actual": actual} if actual else {})
    zone_suffixes = {"Local": "", "UTC": "Z"}
    timestamps = {
        f"{kind}Time{zone}": {"DateTime": times[kind] + zone_suffixes[zone]}
        for kind in times
        for zone in zone_suffixes
    }
    return {"AirportCode": airport, **timestamps}


def flight_json(
    number: str | int = "012",
    departure: str = "2024-10-03T10:00",
    arrival: str = "2024-10-03T12:45",
    departed: str | None = None,
    landed: str | None = None,
    route: tuple[str, str] = ("XQH", "XQN"),
) -> dict:
    """Build one flight in the status feed's format, with local times equal to UTC."""
    return {
        "Departure": _flight_endpoint_json(route[0], departure, departed),
        "Arrival": _flight_endpoint_json(route[1], arrival, landed),
        "MarketingCarrier": {"FlightNumber": number},
        "Equipment": {"AircraftCode": "R70"},
    }


def flight_payload(payload_id: int, flights: object, **changes) -> dict:
    """Build a successful flight status response, fetched ``payload_id`` minutes after a fixed base time."""
    return {
        "payload_id": payload_id,
        "airport": "XQH",
        "requested_at": local("2024-10-03"),
        "fetched_at": parse_utc("2024-10-04") + timedelta(minutes=payload_id),
        "http_status": 200,
        "body": json.dumps({"FlightStatusResource": {"Flights": {"Flight": flights}}}),
    } | changes


def hour_json(time: str, **changes) -> dict:
    return {
        "time": time,
        **READINGS,
        "condition": {"text": "Clear", "code": 1000},
    } | changes


def full_day_json(day: str = "2024-10-03", **changes) -> list[dict]:
    return [hour_json(f"{day} {hour:02}:00", **changes) for hour in range(24)]


def weather_payload(
    payload_id: int,
    hours: object,
    airport: str = "XQH",
    day: str = "2024-10-03",
    **changes,
) -> dict:
    """Build a successful weather response, fetched ``payload_id`` minutes after a fixed base time."""
    return {
        "payload_id": payload_id,
        "airport": airport,
        "requested_day": date.fromisoformat(day),
        "fetched_at": parse_utc("2024-10-04") + timedelta(minutes=payload_id),
        "http_status": 200,
        "body": json.dumps({"forecast": {"forecastday": [{"hour": hours}]}}),
    } | changes


def weather_record(time: datetime, **changes) -> dict:
    return {
        "time_local": time,
        **READINGS,
        "condition_text": "Clear",
        "condition_code": 1000,
    } | changes


def stored_flight(
    record_id: int, departure: str = "2024-09-20T10:00", **changes
) -> dict:
    """Build a fully populated record of an on-time, two-hour flight."""
    start = local(departure)
    end = start + timedelta(hours=2)
    return {
        "record_id": record_id,
        "inserted_at": end.replace(tzinfo=UTC),
        "flight_number": "012",
        "departure_airport": "XQH",
        "departure_time_local": start,
        "departure_time_utc": start.replace(tzinfo=UTC),
        "departure_delay_duration": 0.0,
        "departure_weather": weather_record(start),
        "arrival_airport": "XQN",
        "arrival_time_local": end,
        "arrival_time_utc": end.replace(tzinfo=UTC),
        "arrival_delay_duration": 7200.0,
        "arrival_weather": weather_record(end),
        "aircraft_code": "R70",
        "source_tag": "archive",
    } | changes


def request_fields(**changes) -> dict:
    defaults = {"string": "Clear", "int": 5, "double": 10.5}
    fields = {feature.field: defaults[feature.kind] for feature in FEATURES}
    return fields | {"DepartureAirport": "XQH", "ArrivalAirport": "XQN"} | changes


def request(request_id: int, received_at: str = "2024-10-01T08:05", **changes) -> dict:
    return {
        "request_id": request_id,
        "received_at": parse_utc(received_at),
        "body": json.dumps(request_fields(**changes)),
    }


def make_learnable_flights(count: int, seed: int = 1) -> list[dict]:
    """Generate flights, mostly in September, whose label is a function of route and precipitation plus a little noise."""
    rng = random.Random(seed)
    hours_by_airport = {"XQH": 1, "XQN": 2, "ZZA": 5, " zza": 3, None: 4}
    flights = []
    for record_id in range(count):
        origin, destination = rng.choices(list(hours_by_airport), k=2)
        start = local("2024-09-01") + timedelta(minutes=rng.randrange(32 * 24 * 60))
        precip_mm = rng.randrange(50) / 10
        flights.append(
            stored_flight(
                record_id,
                start.isoformat(),
                flight_number=rng.choice(["012", "12", "77", None]),
                departure_airport=origin,
                arrival_airport=destination,
                departure_delay_duration=-round(
                    60 * (3 * precip_mm + rng.randrange(9))
                ),
                departure_weather=weather_record(
                    start, precip_mm=precip_mm, gust_kph=float(rng.randrange(60))
                ),
                arrival_delay_duration=round(
                    3600 * hours_by_airport[origin]
                    + 1800 * hours_by_airport[destination]
                    + 300 * precip_mm
                )
                + rng.randrange(-300, 300),
            )
        )
    return flights


class _EdgeCaseRowGenerator:
    """Generates random rows in which about one value in eight is an edge case."""

    AIRPORTS = (
        "XQH",
        "XQH",
        "XQN",
        "XQN",
        "xqh",
        " XQH",
        "",
        "Ärø",
        "\U0001f6eb",
        "￮",
        "None",
    )
    CONDITIONS = ("Rain", "rain ", "N/A", "", "Nebel\nüber See", "XQH")
    NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.1, -15.0)
    BODIES = (
        None,
        "",
        " \t\r\n",
        "<html>",
        "null",
        "[]",
        "7",
        '{"Error": {}}',
        '{"a": 1} trailing',
        '{"a": [1, 2',
    )
    READINGS = ("N/A", "7", True, None, 54.5, [1])
    TIMES = (
        "2024-02-30T10:00",
        "2024-10-03T24:00",
        "2024-10-03",
        "2024-10-03T10:00\n",
        "soon",
        1015,
        None,
    )

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.draw.choice(edge_cases) if self.draw.random() < 0.12 else default

    def time(self, start: str, days: int) -> datetime:
        return local(start) + timedelta(minutes=30 * self.draw.randrange(48 * days))

    def spoiled(self, row: dict) -> dict:
        row["body"] = self.mostly(row["body"], row["body"][:-1], *self.BODIES)
        if "http_status" in row:
            row["http_status"] = self.mostly(200, None, 399, 400)
            row["fetched_at"] = self.time("2024-10-07", 1).replace(minute=0, tzinfo=UTC)
        return row

    def weather(self, time: datetime) -> dict | None:
        readings = {
            name: self.mostly(self.draw.randrange(400) / 10, *self.NUMBERS)
            for name in ("temp_c", "gust_kph")
        }
        humidity = self.mostly(self.draw.randrange(101), None)
        condition = self.mostly("Clear", None, *self.CONDITIONS)
        observed_at = self.mostly(
            time,
            None,
            time + timedelta(hours=1),
            time - timedelta(hours=1, microseconds=1),
        )
        return self.mostly(
            weather_record(
                observed_at, **readings, humidity=humidity, condition_text=condition
            ),
            None,
            {},
        )

    def stored_flight(self, record_id: int) -> dict:
        boundary_times = (
            local("2024-09-27"),
            local("2024-09-26T23:59:59.999999"),
            local("2024-10-06T02:30:15.25"),
        )
        row = stored_flight(
            record_id,
            self.mostly(self.time("2024-09-10", 27), *boundary_times).isoformat(),
        )
        for side in ("departure", "arrival"):
            row[f"{side}_airport"] = self.mostly(self.draw.choice(self.AIRPORTS), None)
            row[f"{side}_weather"] = self.weather(row[f"{side}_time_local"])
            row[f"{side}_delay_duration"] = self.mostly(
                300.0 * self.draw.randrange(-12, 9), 7.5, 4e5, *self.NUMBERS
            )
        for name in (
            "flight_number",
            "departure_time_local",
            "arrival_time_local",
            "departure_time_utc",
        ):
            row[name] = self.mostly(row[name], row[name], None)
        return row | {"inserted_at": self.time("2024-08-20", 60).replace(tzinfo=UTC)}

    def reported_flight(self) -> object:
        start = self.draw.choice(
            [
                local("2024-10-03T10:00"),
                local("2024-10-06T01:30"),
                self.time("2024-10-03", 4),
            ]
        )
        times = [
            start + timedelta(minutes=minutes)
            for minutes in (0, 150, self.draw.choice([0, 15, 60]), 165)
        ]
        iso_times = [
            time.isoformat(timespec=self.mostly("minutes", "seconds")) for time in times
        ]
        actual_times = [
            self.draw.choice([iso_time, iso_time, None]) for iso_time in iso_times[2:]
        ]
        route = self.mostly(("XQH", "XQN"), ("XQN", "xqh"), ("", "XQH"))
        flight = flight_json(
            self.mostly("012", 12, "12", ""), *iso_times[:2], *actual_times, route
        )
        if self.draw.random() < 0.15:
            name = self.draw.choice(
                ["ScheduledTimeLocal", "ActualTimeLocal", "ActualTimeUTC"]
            )
            flight["Arrival"][name] = self.mostly(
                {"DateTime": self.draw.choice(self.TIMES)}, None, {}, "text"
            )
        return self.mostly(
            flight, flight, flight | {"Equipment": None}, None, 5, [flight]
        )

    def flight_payload(self, payload_id: int) -> dict:
        flights = [self.reported_flight() for _ in range(self.draw.randrange(7))]
        request_params = {
            "airport": self.mostly("XQH", "", "XQN", "xqh"),
            "requested_at": self.time("2024-10-02", 6),
        }
        return self.spoiled(
            flight_payload(
                payload_id,
                self.mostly(flights, self.reported_flight(), "none"),
                **request_params,
            )
        )

    def weather_payload(self, payload_id: int) -> dict:
        day = self.time("2024-10-02", 5).date().isoformat()
        hours = []
        for _ in range(self.draw.choice([0, 1, 3, 30])):
            time = self.mostly(self.time(day, 1), self.time("2024-10-01", 8))
            time += timedelta(seconds=self.mostly(0, 1, 601))
            readings = {
                name: self.mostly(self.draw.randrange(90), *self.READINGS)
                for name in READINGS
            }
            condition = {"text": self.draw.choice(self.CONDITIONS), "code": 7.0}
            condition = self.mostly(condition, None, {"code": 1.5}, "fog")
            time_str = self.mostly(time.isoformat(" "), time.isoformat(), "--:--", None)
            hours.append(
                self.mostly(
                    hour_json(time_str, **readings, condition=condition), None, 3
                )
            )
        return self.spoiled(
            weather_payload(
                payload_id, hours, self.draw.choice(["XQH", "XQN", "xqh"]), day
            )
        )

    def document(self, document_id: int) -> dict:
        fields = {"FlightNumber": self.mostly("012", 12, None), "source": "archive"}
        for side in ("Departure", "Arrival"):
            time = self.time("2024-06-01", 3).isoformat()
            readings = {
                name: self.mostly(value, "N/A", "7", False, 54.5)
                for name, value in READINGS.items()
            }
            fields |= {
                f"{side}Airport": self.draw.choice(self.AIRPORTS),
                f"{side}TimeLocal": self.mostly(time, *self.TIMES),
                f"{side}TimeUTC": self.mostly(f"{time}Z", time, f"{time[:16]}Z"),
                f"{side}DelayDuration": self.mostly(-600.0, 0, "N/A", None),
                f"{side}Weather": self.mostly(
                    {"time": time, "condition_text": "N/A", **readings}, {}, None, "N/A"
                ),
            }
        return self.spoiled({"document_id": document_id, "body": json.dumps(fields)})

    def request(self, request_id: int) -> dict:
        values = (
            54.0,
            "54",
            " 1e1 ",
            54.5,
            "12,5",
            "N/A",
            "NaN",
            "1e999",
            "+5",
            "",
            None,
            True,
            2**31,
            -(2**31),
            [5],
        )
        changes = {"DepartureTempC": self.draw.randrange(-200, 500) / 10}
        changes["ArrivalAirport"] = self.mostly("XQN", "NEW", "")
        if self.draw.random() < 0.6:
            changes[self.draw.choice(FEATURES).field] = self.draw.choice(values)
        received_at = self.time("2024-09-30T22:00", 1) + timedelta(
            microseconds=self.mostly(0, -1)
        )
        return self.spoiled(request(request_id, received_at.isoformat(), **changes))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with nulls, duplicates, boundary values and malformed bodies.

    A third of the stored flights are duplicates of a single flight.
    """
    generator = _EdgeCaseRowGenerator(seed)
    duplicate_flight = stored_flight(
        0, "2024-10-03T10:30", departure_delay_duration=-1800.0
    )
    documents = [generator.document(document_id) for document_id in range(60)]
    requests = [generator.request(request_id) for request_id in range(200)]
    run_ids = [f"{number:032x}" for number in range(16)]
    predictions = [
        {
            "record_id": record_id,
            "run_id": run_id,
            "raw_prediction": generator.mostly(
                record_id * 7.5 - 900, *generator.NUMBERS
            ),
        }
        for run_id in run_ids[1:]
        for record_id in generator.draw.sample(range(620), 80)
    ]
    airport_names = [
        None,
        "",
        "Twin Field",
        "Twin Field",
        ' "Quoted", padded ',
        "Two\nlines",
        "Back\\slash",
        "空港",
    ]
    return {
        "stored_flights": [
            generator.stored_flight(n) if n % 3 else duplicate_flight | {"record_id": n}
            for n in range(600)
        ],
        "flight_payloads": [
            generator.flight_payload(payload_id) for payload_id in range(150)
        ],
        "weather_payloads": [
            generator.weather_payload(payload_id) for payload_id in range(90)
        ],
        "flight_documents": documents + documents[:9],
        "prediction_requests": requests + requests[:30] * 3,
        "holdout_predictions": predictions + predictions[:40],
        "model_runs": [
            {
                "run_id": run_id,
                "model_version": generator.mostly(version, None),
                "started_at": parse_utc("2024-10-01"),
            }
            for version, run_id in enumerate(run_ids[:-1])
        ],
        "airports": [
            {
                "row_no": 100 - 3 * index,
                "iata": code,
                "airport_name": generator.draw.choice(airport_names),
            }
            for index, code in enumerate(
                [
                    *generator.AIRPORTS[:-2],
                    *generator.AIRPORTS[:5],
                    None,
                    "\t",
                    "UNUSED",
                ]
            )
        ],
        "polled_airports": [
            {"list_no": n, "airport": code}
            for n, code in enumerate(["XQH", "", "XQH", "XQN", "NEW"])
        ],
    }
