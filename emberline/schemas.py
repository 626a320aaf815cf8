"""Explicit schemas as Spark DDL strings. Readers never use schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from emberline.rules import UTC_TIME_PATTERN

# Field names and types of a reading in the landing JSON. The "timestamp" field is stored as ``event_time``.
JSON_FIELDS = {
    "device_id": "string",
    "timestamp": "string",
    "temperature": "double",
    "humidity": "double",
    "status": "string",
}
READING_COLUMNS = ("device_id", "event_time", "temperature", "humidity", "status")

_RAW_FIELDS = "device_id string, event_time string, temperature double, humidity double, status string"
_CLEAN_FIELDS = "device_id string, event_time timestamp, temperature double, humidity double, status string"
_LINEAGE_FIELDS = "_input_file_name string, _ingested_time timestamp"

# Layer schemas as written by ingestion. ``_position`` is the reading's index within its source file.
BRONZE = f"{_RAW_FIELDS}, {_LINEAGE_FIELDS}, _position int"
SILVER = f"{_CLEAN_FIELDS}, {_LINEAGE_FIELDS}, _position int"
GOLD = (
    "device_id string, window_start timestamp, window_end timestamp, "
    "avg_temperature double, avg_humidity double, max_temperature double, alert_status string"
)

# Partition column for stored tables: the UTC date of the row's event time.
DATE_COLUMN = "event_date"
# Bronze event times are not validated yet, so it is partitioned by UTC ingestion date.
INGESTION_DATE_COLUMN = "ingestion_date"

# Input tables in a data directory. ``seq`` is the unique arrival order, used as a tiebreaker for equal timestamps.
TABLES = {
    "landing_files": "file_name string, landed_time timestamp, body string",
    "landing_lines": "file_name string, line_text string",
    "bronze_readings": f"seq bigint, {_RAW_FIELDS}, {_LINEAGE_FIELDS}",
    "silver_readings": f"seq bigint, {_CLEAN_FIELDS}, {_LINEAGE_FIELDS}",
    "fast_clock_readings": f"seq bigint, {_CLEAN_FIELDS}, {_LINEAGE_FIELDS}",
    "device_roster": "device_id string, site string, asset_type string, temperature_limit double",
}


@dataclass(frozen=True)
class FeedSchema:
    """Device payload schema: optional ``extra_fields`` (``double`` or ``string``) and the timestamp pattern.

    A deployed pipeline can resume with additional fields or a different pattern. Existing rows are not rewritten
    and read as null in the new fields. If ``version`` is set, each ingested row records it as ``schema_version``.
    """

    extra_fields: Mapping[str, str] = field(default_factory=dict, hash=False)
    time_pattern: str = UTC_TIME_PATTERN
    version: int | None = None

    def __post_init__(self):
        reserved_names = {
            *JSON_FIELDS,
            *READING_COLUMNS,
            DATE_COLUMN,
            INGESTION_DATE_COLUMN,
            "schema_version",
        }
        for name, dtype in self.extra_fields.items():
            if (
                dtype not in ("double", "string")
                or not name.isidentifier()
                or name[0] == "_"
                or name.lower() in reserved_names
            ):
                raise ValueError(
                    f"{name} {dtype} is not a new, plainly named field of type double or string"
                )

    @property
    def fields(self) -> dict[str, str]:
        """All declared JSON fields and their types."""
        return {**JSON_FIELDS, **self.extra_fields}

    @property
    def bronze(self) -> str:
        """The Bronze table schema."""
        return self._extend(BRONZE)

    @property
    def silver(self) -> str:
        """The Silver table schema."""
        return self._extend(SILVER)

    def _extend(self, schema: str) -> str:
        added_fields = {
            **self.extra_fields,
            **({} if self.version is None else {"schema_version": "int"}),
        }
        return ", ".join(
            [schema, *(f"`{name}` {dtype}" for name, dtype in added_fields.items())]
        )
