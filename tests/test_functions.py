"""Test the timestamp, mean and file name column expressions against the standard library."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from emberline.functions import clock, measures, payloads
from tests.fleet import format_device_time, time_at


def evaluate(spark, data_type: str, values, *expressions) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    columns = [
        column.to_pylist() for column in df.select(*expressions).toArrow().columns
    ]
    return columns[0] if len(columns) == 1 else list(zip(*columns, strict=True))


def test_parse_device_time_accepts_only_valid_utc_timestamps_in_device_format(spark):
    expected = {
        "2025-03-09T02:30:00.123Z": time_at(150, 0.123),
        "2025-03-09t02:30:00.1z": time_at(150, 0.1),
        "2024-02-29T00:00:00.00Z": datetime(2024, 2, 29, tzinfo=UTC),
        "2025-02-29T00:00:00.000Z": None,
        "2025-03-09T24:00:00.000Z": None,
        "2025-03-09T23:59:60.000Z": None,
        "2025-03-09T02:30:00Z": None,
        "2025-03-09T02:30:00.1234Z": None,
        "2025-03-09T02:30:00.123+00:00": None,
        " 2025-03-09T02:30:00.123Z": None,
        "2025-03-09T02:30:00.123Z\n": None,
        "": None,
        None: None,
    }
    assert evaluate(
        spark, "string", expected, clock.parse_device_time("value")
    ) == list(expected.values())


def test_parse_any_time_accepts_other_unambiguous_formats(spark):
    expected = {
        " 1741478400123 ": time_at(seconds=0.123),
        "2025-03-09 02:30:00": time_at(150),
        "2025-03-09t02:30:00.999999999z": time_at(150, 0.999),
        "2025-03-09T02:30:00-03:30": time_at(hours=6),
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999000, UTC),
        "174147840012": None,
        "2025-03-09": None,
        "2025-02-30 00:00:00": None,
        "2025-03-09T02:30:00.": None,
        "2025-03-09T02:30:00+0330": None,
        "\t2025-03-09T02:30:00Z": None,
    }
    assert evaluate(spark, "string", expected, clock.parse_any_time("value")) == list(
        expected.values()
    )


def test_dates_and_formatted_times_use_utc_across_dst_and_before_epoch(spark):
    times = [time_at(minutes, 9.0409) for minutes in range(-60, 480, 30)] + [
        datetime(1969, 12, 31, 23, 59, 59, 5000, UTC)
    ]
    expressions = (
        clock.format_iso_millis("value"),
        clock.time_of_day("value"),
        clock.utc_date("value"),
        clock.floor_time("value", clock.HOUR),
    )
    assert evaluate(spark, "timestamp", times, *expressions) == [
        (
            format_device_time(time),
            f"{time:%H:%M:%S}",
            time.date(),
            time.replace(minute=0, second=0, microsecond=0),
        )
        for time in times
    ]
    assert evaluate(
        spark,
        "timestamp",
        [time_at(hours=23.5)],
        clock.utc_date(clock.subtract_duration("value", clock.DAY)),
    ) == [date(2025, 3, 8)]


def rounded_means(spark, groups: list[list[Decimal]], scale: int) -> list[float]:
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    means = (
        spark.createDataFrame(rows, "number int, value double")
        .groupBy("number")
        .agg(measures.mean("value", scale))
    )
    return [mean for _, mean in sorted(means.collect())]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.decimals(-130, 660, places=2), min_size=1, max_size=6),
        min_size=40,
        max_size=80,
    ),
    st.sampled_from([1, 2]),
)
def test_mean_matches_decimal_arithmetic(spark, groups, scale):
    expected = [
        (sum(group) / len(group)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        for group in groups
    ]
    assert rounded_means(spark, groups, scale) == list(map(float, expected))


def test_mean_rounds_half_away_from_zero(spark):
    tenths = range(-1300, 6600)
    groups = [[Decimal(tenth) / 10, Decimal(tenth + 1) / 10] for tenth in tenths]
    assert rounded_means(spark, groups, 1) == [
        (tenth + 1 if tenth >= 0 else tenth) / 10 for tenth in tenths
    ]


def test_mean_handles_high_precision_and_very_large_values(spark):
    high_precision_mean, large_mean = rounded_means(
        spark, [[Decimal("0.04999999")], [Decimal("3e38"), Decimal("1e38")]], 1
    )
    assert high_precision_mean == 0.0
    assert abs(large_mean / 2e38 - 1) < 1e-12


def test_file_names(spark):
    assert (
        evaluate(
            spark,
            "string",
            ["s3a://b/x/y.json", "y.json"],
            payloads.file_basename("value"),
        )
        == ["y.json"] * 2
    )
    (name,) = evaluate(
        spark, "timestamp", [time_at()], payloads.batch_file_name("value", lit(7))
    )
    assert name == "telemetry_1741478400_7.json"
