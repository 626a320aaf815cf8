"""Data quality metrics for the feed: per file, per field, per device and overall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    lit,
    map_keys,
    nullif,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from emberline.functions.payloads import tag_strings
from emberline.operators.cleansing import has_invalid_event_time, is_clean
from emberline.operators.parsing import EMPTY_STRUCT_TYPE, with_parsed_objects
from emberline.operators.skew import join_lookup_table
from emberline.rules import OVERHEAT_THRESHOLD
from emberline.schemas import JSON_FIELDS, READING_COLUMNS
from emberline.sources.folders import materialize

# Expected prefix of a JSON value of each declared type, after tag_strings is applied.
_TYPE_PREFIX_PATTERNS = {"string": "^s", "double": "^[-0-9]"}


def quality_funnel(bronze: DataFrame) -> DataFrame:
    """Count the raw, clean and filtered readings in a batch or a stream."""
    totals = bronze.agg(
        count("*").alias("raw_rows"), count_if(is_clean()).alias("clean_rows")
    )
    return totals.withColumn("filtered_rows", col("raw_rows") - col("clean_rows"))


def layer_counts(bronze: DataFrame) -> DataFrame:
    """Return the size of each stage: files, raw rows, clean rows and devices with a current state."""

    def count_keys_and_rows(
        df: DataFrame, key: str, keys_layer: str, rows_layer: str
    ) -> DataFrame:
        key_counts = df.groupBy(key).count()
        totals = key_counts.agg(
            count("*").alias(keys_layer),
            coalesce(F.sum("count"), lit(0)).alias(rows_layer),
        )
        return totals.unpivot([], [keys_layer, rows_layer], "layer", "row_count")

    raw_counts = count_keys_and_rows(bronze, "_input_file_name", "landing", "bronze")
    return raw_counts.union(
        count_keys_and_rows(
            bronze.where(is_clean()), "device_id", "device_state", "silver"
        )
    )


def device_quality_scorecard(bronze: DataFrame) -> DataFrame:
    """Count each device's rejected, incomplete and duplicate readings. Rows with a null device ID form one group."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        bronze.groupBy(*READING_COLUMNS)
        .count()
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("raw_rows"),
            count_rows_where(is_clean()).alias("clean_rows"),
            count_rows_where(has_invalid_event_time()).alias("bad_time_rows"),
            count_rows_where(col("humidity").isNull()).alias("null_humidity_rows"),
            count_rows_where(col("temperature").isNull()).alias(
                "null_temperature_rows"
            ),
            F.sum(col("count") - 1).alias("repeated_rows"),
        )
        .withColumn(
            "reject_rate", (col("raw_rows") - col("clean_rows")) / col("raw_rows")
        )
    )


def status_alert_agreement(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Cross-tabulate each device's self-reported warnings against its measured overheating."""
    is_overheating = col("temperature") > threshold
    has_warning = col("status").eqNullSafe("WARNING")
    return silver.groupBy("device_id").agg(
        count_if(is_overheating & has_warning).alias("hot_warned"),
        count_if(is_overheating & ~has_warning).alias("hot_unwarned"),
        count_if(~is_overheating & has_warning).alias("cool_warned"),
        count_if(~is_overheating & ~has_warning).alias("cool_unwarned"),
        count_if(col("temperature").isNull()).alias("no_temperature"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each landed file as ok, empty or malformed, and identify the original of each duplicate upload.

    Bodies are read once and never shuffled; they are compared by their SHA-256 digests.
    """
    record_count = coalesce(array_size("objects"), lit(0))
    file_status = (
        when(col("objects").isNull(), "malformed")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    validated = with_parsed_objects(files, col("body"), EMPTY_STRUCT_TYPE).select(
        "file_name",
        "landed_time",
        file_status.alias("verdict"),
        record_count.cast("long").alias("record_count"),
        octet_length("body").cast("long").alias("body_bytes"),
        unhex(sha2("body", 256)).alias("digest"),
    )
    validated = materialize(validated, "checked-files")
    duplicate_digests = (
        validated.where(col("verdict") == "ok")
        .groupBy("digest")
        .agg(
            F.min(struct("landed_time", "file_name"))["file_name"].alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return join_lookup_table(validated, duplicate_digests, ["digest"]).select(
        "file_name",
        "verdict",
        "record_count",
        "body_bytes",
        nullif("original", "file_name").alias("duplicate_of"),
    )


def _detect_field_issues(fields: Column) -> Column:
    """Return the ``(field_name, issue)`` pairs for a JSON object with tagged strings, parsed as a string map."""
    expected_keys = lit(list(JSON_FIELDS))
    actual_keys = transform(map_keys(fields), lambda key: substr(key, lit(2)))
    wrong_type_keys = [
        when(~fields[f"s{key}"].rlike(_TYPE_PREFIX_PATTERNS[dtype]), key)
        for key, dtype in JSON_FIELDS.items()
    ]

    def build_issues(keys: Column, issue: str) -> Column:
        return transform(
            keys, lambda key: struct(key.alias("field_name"), lit(issue).alias("issue"))
        )

    return concat(
        build_issues(array_except(actual_keys, expected_keys), "unknown"),
        build_issues(array_except(expected_keys, actual_keys), "missing"),
        build_issues(array_compact(array(*wrong_type_keys)), "wrong_type"),
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Count the records and files where a key is unknown, missing or of the wrong type, with first and last landing times."""
    return (
        with_parsed_objects(files, tag_strings(col("body")), "map<string, string>")
        # A plain explode would make Spark add a filter that parses every body a second time.
        .select("file_name", "landed_time", explode_outer("objects").alias("fields"))
        .select("file_name", "landed_time", inline(_detect_field_issues(col("fields"))))
        .groupBy("field_name", "issue")
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("landed_time").alias("first_landed"),
            F.max("landed_time").alias("last_landed"),
        )
    )
