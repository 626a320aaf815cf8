"""Parse landed JSON text into raw readings using the declared schema. Supports batch and streaming input.

Keys are case-sensitive, unknown keys are ignored and missing keys become null. A measurement that is not
a JSON number becomes null without affecting other fields. Malformed input never raises an error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    forall,
    get,
    lit,
    posexplode,
    size,
    when,
)

from emberline.functions.payloads import (
    array_items,
    is_blank,
    parse_array,
    quote_numeric_text,
    starts_as_object,
)
from emberline.schemas import JSON_FIELDS

EMPTY_STRUCT_TYPE = "struct<>"


def with_parsed_objects(
    df: DataFrame, json_text: Column, object_type: str
) -> DataFrame:
    """Parse a JSON array of objects, or a single object, into an ``objects`` array column.

    The array is empty for blank text, and null for malformed JSON or any other JSON structure.
    """
    is_single_object = starts_as_object(col("_text"))
    array_text = (
        when(is_blank(col("_text")), "[]")
        .when(is_single_object, concat(lit("["), "_text", lit("]")))
        .otherwise(col("_text"))
    )
    items = array_items(col("_parsed"))
    # A parse error may be just a type mismatch. Reparsing with an empty schema distinguishes that from malformed JSON.
    is_valid_json = (
        col("_parsed.damage").isNull()
        | parse_array(col("_array"), EMPTY_STRUCT_TYPE)["damage"].isNull()
    )
    has_only_objects = forall(items, lambda item: item.isNotNull()) & (
        ~is_single_object | (size(items) == 1)
    )
    return (
        df.withColumn("_text", json_text)
        .withColumn("_array", array_text)
        .withColumn("_parsed", parse_array(col("_array"), object_type))
        .select(
            *df.columns, when(has_only_objects & is_valid_json, items).alias("objects")
        )
    )


def _reading_type(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{key}`: {dtype}" for key, dtype in fields.items())
        + ">"
    )


def _reading_columns(reading: Column, fields: Mapping[str, str]) -> list[Column]:
    return [
        reading[key].alias("event_time" if key == "timestamp" else key)
        for key in fields
    ]


def parse_files(files: DataFrame, fields: Mapping[str, str] = JSON_FIELDS) -> DataFrame:
    """Parse each file's ``body`` into one row per reading, with its ``_position`` in the file.

    A blank or empty file produces no rows. A malformed file produces one row of nulls, so it appears in the audit.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    readings = coalesce("objects", array(lit(None).cast(_reading_type(fields))))
    return (
        with_parsed_objects(
            files, quote_numeric_text(col("body"), fields), _reading_type(fields)
        )
        .select(
            *passthrough_columns, posexplode(readings).alias("_position", "reading")
        )
        .select(
            *_reading_columns(col("reading"), fields), *passthrough_columns, "_position"
        )
    )


def parse_lines(lines: DataFrame, fields: Mapping[str, str] = JSON_FIELDS) -> DataFrame:
    """Parse each non-blank ``line_text`` into a reading, or into a row of nulls flagged ``is_malformed``."""
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    line = col("line_text")
    object_text = when(starts_as_object(line), quote_numeric_text(line, fields))
    return with_parsed_objects(
        lines.where(~is_blank(line)), object_text, _reading_type(fields)
    ).select(
        *_reading_columns(get("objects", 0), fields),
        *passthrough_columns,
        col("objects").isNull().alias("is_malformed"),
    )


def with_ingested_time(df: DataFrame, ingested_time: Column | None = None) -> DataFrame:
    """Add an ``_ingested_time`` column, defaulting to the processing time of the batch."""
    return df.withColumn(
        "_ingested_time",
        current_timestamp() if ingested_time is None else ingested_time,
    )
