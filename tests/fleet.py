"""Builders for small test tables. All devices, readings and malformed files are synthetic."""

import itertools
import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberline.schemas import TABLES

BASE_TIME = datetime(2025, 3, 9, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def time_at(minutes: float = 0, seconds: float = 0, hours: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def format_device_time(time: datetime) -> str:
    """Format a timestamp in the ISO 8601 format that devices send."""
    return time.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build one of the input tables, filling omitted columns with default values."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLES[name].split(","))
    )
    defaults = {
        "device_id": "a",
        "temperature": 20.0,
        "humidity": 50.0,
        "status": "OK",
        "_input_file_name": "/landing/first.json",
        "_ingested_time": BASE_TIME,
        "landed_time": BASE_TIME,
    }
    return pa.Table.from_pylist(
        [{"seq": seq, **defaults, **row} for seq, row in enumerate(rows, 1)], schema
    )


def make_silver(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Build a Silver DataFrame from ``(device_id, event_time, temperature[, humidity])`` tuples in arrival order."""
    columns = ("device_id", "event_time", "temperature", "humidity")
    return spark.createDataFrame(
        table(
            "silver_readings",
            (dict(zip(columns, row, strict=False)) for row in readings),
        )
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir``; unspecified tables are written empty."""
    for name in TABLES:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_measurements(rng: random.Random) -> list[tuple]:
    edge_values = [
        80.0,
        80.04,
        80.05,
        30.0,
        30.05,
        -0.04,
        -20.15,
        20.15,
        8.0,
        -127.0,
        655.35,
        None,
    ]

    def sample_measures(mean: float) -> tuple:
        temperature = (
            rng.choice(edge_values)
            if rng.random() < 0.2
            else round(rng.gauss(mean, 2), 2)
        )
        return temperature, (
            rng.choice([35.25, 255.0])
            if rng.random() < 0.1
            else round(rng.uniform(35, 65), 2)
        )

    def sample_event_time() -> datetime:
        offset = (
            rng.randrange(-40, 30) * 60
            if rng.random() < 0.3
            else rng.randrange(-2_400_000, 1_800_000) / 1000
        )
        return time_at(seconds=offset, hours=rng.choice([0, 24, 36]))

    baselines = {
        "press": 28,
        "truck": -20,
        "": 25,
        "PRESS": 25,
        " press": 25,
        "kühl-\uff5e": 4,
        "kühl-\U0001f600": 4,
    }
    rows = [
        (device, sample_event_time(), *sample_measures(mean))
        for device, mean in baselines.items()
        for _ in range(90)
    ]
    rows += [("turbine", sample_event_time(), *sample_measures(27)) for _ in range(400)]
    rows += [("turbine", time_at(-20), *sample_measures(27)) for _ in range(100)]
    rows += [
        ("turbine", time_at(minutes=45, seconds=i // 2), 26.5, 44.0) for i in range(120)
    ]
    rows += [
        ("turbine", time_at(minutes=50, seconds=i), 90.0 + i % 3, 40.0)
        for i in range(90)
    ]
    rows += [("resent", time_at(minutes=i % 14), 21.0, 50.0) for i in range(28)]
    rows += [
        ("constant", time_at(minutes=i, hours=hours), 21.0, 50.0)
        for i in range(35)
        for hours in (0, 24)
    ]
    rows += [
        ("no-thermometer", time_at(minutes=minute), None, 50.0)
        for minute in (0, 10, 20.001)
    ]
    rows += [
        ("once", time_at(hours=36, minutes=31), 95.0, 50.0),
        ("press", datetime(2000, 1, 1, tzinfo=UTC), 85.0, 50.0),
    ]
    rows += [
        (f"rack-{n}", time_at(minutes=n * 5 + i), 88.0, 30.0 + i)
        for n in range(4)
        for i in range(10)
    ]
    return rows


def _build_landing_tables(bronze: list[dict]) -> dict[str, list[dict]]:
    def to_payload(row: dict) -> dict:
        fields = {
            key: row[key] for key in ("device_id", "temperature", "humidity", "status")
        }
        return {**fields, "timestamp": row["event_time"]}

    batches = [bronze[start : start + 40] for start in range(0, len(bronze), 40)]
    files = [
        (
            batch[-1]["_ingested_time"],
            json.dumps([to_payload(row) for row in batch], indent=2),
        )
        for batch in batches
    ]
    reading = to_payload(bronze[0]) | {
        "device_id": "press",
        "timestamp": format_device_time(time_at(-5)),
        "humidity": 50,
    }
    edge_payloads = [
        reading
        | {
            "temperature": "91.5",
            "firmware": {"status": "retry", "tags": ["a]", "{b"]},
        },
        reading | {"device_id": 7, "Temperature": None},
        reading | {"timestamp": 0, "humidity": "NaN"},
        {},
    ]
    malformed = [
        "",
        " \n",
        "[]",
        "gateway full",
        "null",
        "[1]",
        "[{}, null]",
        "[{}] more",
        "{},{}",
        files[0][1][:-20],
    ]
    edge_bodies = [
        *malformed,
        json.dumps(edge_payloads),
        json.dumps(reading),
        files[1][1],
        files[1][1],
        "[]",
    ]
    edge_bodies += [
        f'[{json.dumps(reading)}], "gateway": "g1"',
        '{"x": {"k": 1, "k": 2}, "humidity": [1]}',
    ]
    files += [(time_at(-1), body) for body in edge_bodies]
    utc_offsets = ["Z", "+02:00", "-03:30", "+18:00", "+18:01", "+0200"]
    evolved_payloads = [
        reading
        | {
            "timestamp": f"2025-03-09T01:00:00.5{offset}",
            "vibration": 0.125,
            "firmware": 7,
        }
        for offset in utc_offsets
    ]
    files += [
        (
            time,
            json.dumps(
                [*evolved_payloads, reading | {"vibration": "1", "firmware": " b "}]
            ),
        )
        for time in (time_at(-1), time_at(90))
    ]
    lines = [
        json.dumps(row)
        for row in [*map(to_payload, bronze[:200]), *edge_payloads, reading, reading]
    ]
    return {
        "landing_files": [
            {
                "file_name": f"telemetry_1_{index}.json",
                "landed_time": time,
                "body": body,
            }
            for index, (time, body) in enumerate(files)
        ],
        "landing_lines": [
            {"file_name": "telemetry_1_1.jsonl", "line_text": line}
            for line in [
                *lines,
                "",
                "  ",
                f" {lines[0]} ",
                lines[0][:-1],
                f"[{lines[0]}]",
                "link reset",
            ]
        ],
    }


def write_edge_case_fleet(data_dir: Path) -> str:
    """Write a fleet dataset with a hot key, ties, duplicates, nulls, unregistered IDs, clock skew and late data."""
    rng = random.Random(7)
    statuses = ["OK", "OK", "OK", "WARNING", "warning", "WARNING ", "", None]
    readings = [
        {
            "device_id": device,
            "event_time": time,
            "temperature": temperature,
            "humidity": humidity,
            "status": rng.choice(statuses),
            "_ingested_time": max(time, time_at(-60))
            + timedelta(minutes=rng.choice([-2, 0, 0, 1, 1, 10, 14, 45, 400])),
        }
        for device, time, temperature, humidity in _generate_measurements(rng)
    ]
    readings = sorted(
        readings + rng.sample(readings, 40), key=lambda row: row["_ingested_time"]
    )
    readings = [
        {
            **row,
            "seq": 2**53 + 3 * index,
            "_input_file_name": f"/landing/part-{index // 7}.json",
        }
        for index, row in enumerate(readings)
    ]
    silver = [
        {
            **row,
            "temperature": row["temperature"] and round(row["temperature"], 1) + 0.0,
        }
        for row in readings
    ]

    invalid_times = [
        None,
        "",
        "soon",
        "2025-02-30T00:00:00.000Z",
        "2025-03-09T24:00:00.000Z",
        " 1741478400123 ",
    ]
    alt_format_times = [
        "2025-03-09t02:30:00.1z",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.123456789-03:30",
    ]
    faults = [
        {"device_id": None},
        *[{"humidity": None}] * 6,
        *({"event_time": t} for t in invalid_times + alt_format_times),
    ]
    bronze = [
        {
            **row,
            "event_time": format_device_time(row["event_time"]),
            **(rng.choice(faults) if rng.random() < 0.15 else {}),
        }
        for row in readings
    ]
    roster = [
        {
            "device_id": "press",
            "site": "hall",
            "asset_type": "machine",
            "temperature_limit": 30.0,
        },
        {"device_id": "Press", "site": "hall", "asset_type": "machine"},
        {"device_id": "turbine", "site": "hall", "asset_type": "machine"},
        {"device_id": "truck", "asset_type": "cold_truck", "temperature_limit": -19.0},
        {"device_id": "resent", "site": "machine"},
        *(
            {"device_id": f"rack-{n}", "site": "rüm", "asset_type": "server_room"}
            for n in range(5)
        ),
    ]
    shuffled = {
        "silver_readings": rng.sample(silver, len(silver)),
        "bronze_readings": rng.sample(bronze, len(bronze)),
    }
    clock_skews = [
        timedelta(minutes=10),
        timedelta(minutes=10, milliseconds=1),
        timedelta(hours=5),
        timedelta(days=9000),
    ]
    future_dated = [
        row | {"event_time": row["_ingested_time"] + skew}
        for row, skew in zip(silver[::50], itertools.cycle(clock_skews))
    ]
    return write_tables(
        data_dir,
        device_roster=roster,
        fast_clock_readings=future_dated,
        **shuffled,
        **_build_landing_tables(bronze),
    )
