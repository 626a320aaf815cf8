"""Tests for parsing raw landing data. The malformed JSON samples are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from emberline.operators.parsing import parse_files, parse_lines
from emberline.operators.quality import schema_drift_report, validate_files
from emberline.schemas import READING_COLUMNS, FeedSchema
from tests.compare import collect_rows
from tests.fleet import table

NULL_ROW = (None,) * 5
READING_JSON = '{"device_id": "a", "timestamp": "t", "temperature": 1.5, "humidity": 2, "status": " OK"}'
EXPECTED_VALUES = ("a", "t", 1.5, 2.0, " OK")


def parse_bodies(spark, bodies) -> dict[str, list[tuple]]:
    files = spark.createDataFrame(
        [(body, body) for body in bodies], "name string, body string"
    )
    rows_by_body = defaultdict(list)
    for name, *values in (
        parse_files(files)
        .orderBy("_position")
        .select("name", *READING_COLUMNS)
        .collect()
    ):
        rows_by_body[name].append(tuple(values))
    return {body: rows_by_body[body] for body in bodies}


def test_parses_arrays_and_single_objects_and_skips_empty_files(spark):
    expected = {
        f"[\r\n{READING_JSON},\r\n{{}}\r\n]\r\n": [EXPECTED_VALUES, NULL_ROW],
        f" {READING_JSON}\n": [EXPECTED_VALUES],
        "": [],
        " \n\t": [],
        "[ ]": [],
    }
    assert parse_bodies(spark, expected) == expected


def test_malformed_file_yields_single_null_row(spark):
    bodies = [
        f"[{READING_JSON}, {READING_JSON}",
        f"[{READING_JSON},]",
        f"[{READING_JSON}] and more",
        f"[{READING_JSON}]}}",
        f"[{READING_JSON}]}}}}",
        f'[{READING_JSON}], "gateway": "g1"',
        f'[{READING_JSON}], "gateway": []',
        f'[], "items": [{READING_JSON}]',
        f'[{READING_JSON}], "closed": true}}',
        f'[{READING_JSON}]}}, "other": {{"items": []',
        f"[{READING_JSON}][{READING_JSON}]",
        f"{READING_JSON}\n{READING_JSON}",
        f"{READING_JSON},{READING_JSON}",
        f"[{READING_JSON}, null]",
        f"[{READING_JSON}, 3]",
        f"[[{READING_JSON}]]",
        '[{"status": "OK\n, "humidity": 1}]',
        '[{"humidity": NaN}]',
        "[{'humidity': 1}]",
        "null",
        '"text"',
        "upload failed",
    ]
    assert parse_bodies(spark, bodies) == dict.fromkeys(bodies, [NULL_ROW])


def test_invalid_field_does_not_affect_other_fields_or_records(spark):
    expected = {
        f'[{{"temperature": "20.5", "humidity": 1}}, {READING_JSON}]': [
            (None, None, None, 1.0, None),
            EXPECTED_VALUES,
        ],
        '{"temperature": "NaN", "humidity": {"humidity": 1}, "status": "x"}': [
            (None, None, None, None, "x")
        ],
        '{"temperature": true, "humidity": [1], "status": ""}': [
            (None, None, None, None, "")
        ],
        '{"Temperature": 1, "extra": {"status": "retry"}, "humidity": 1e2}': [
            (None, None, None, 100.0, None)
        ],
        '{"device_id": 1.50, "timestamp": 1741348922.5, "status": 1e3}': [
            ("1.50", "1741348922.5", None, None, "1e3")
        ],
        r'{"status": "said \"status\": 5"}': [
            (None, None, None, None, 'said "status": 5')
        ],
    }
    assert parse_bodies(spark, expected) == expected


def test_json_lines_are_parsed_independently(spark):
    lines = [
        READING_JSON,
        "",
        " \t",
        f"  {READING_JSON} ",
        READING_JSON[:-1],
        f"[{READING_JSON}]",
        READING_JSON * 2,
        '{"humidity": "wet"}',
    ]
    parsed = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    assert parsed.collect() == [(*EXPECTED_VALUES, False)] * 2 + [
        (*NULL_ROW, True)
    ] * 3 + [(*NULL_ROW, False)]


def make_landing_files(spark, bodies):
    return spark.createDataFrame(
        table("landing_files", ({"file_name": body, "body": body} for body in bodies))
    )


def test_validation_of_fuzzed_files_matches_strict_json_parser(spark):
    def is_well_formed(body: str) -> bool:
        try:
            parsed = json.loads(body)
        except ValueError:
            return False
        return all(
            isinstance(item, dict)
            for item in (parsed if isinstance(parsed, list) else [parsed])
        )

    rng = random.Random(5)
    valid_body = f'[{READING_JSON}, {{"temperature": "hot", "device_id": "b"}}]'
    insertions = ["", "]", "}", ",", '"', '], "k": [', '}], "k": [{', ', "k": 1', "{}"]
    spans = (
        (rng.randrange(len(valid_body) + 1), rng.randrange(3)) for _ in range(3000)
    )
    bodies = {
        valid_body[:start] + rng.choice(insertions) + valid_body[start + length :]
        for start, length in spans
    }
    verdicts = dict(
        collect_rows(
            validate_files(make_landing_files(spark, bodies)), "file_name", "verdict"
        )
    )
    assert verdicts == {
        body: "ok" if is_well_formed(body) else "malformed" for body in bodies
    }
    assert {
        body: rows != [NULL_ROW] for body, rows in parse_bodies(spark, bodies).items()
    } == {body: is_well_formed(body) for body in bodies}


def test_schema_drift_report_handles_nested_duplicate_keys_and_escaped_names(spark):
    body = r'{"x": {"k": 1, "k": 2}, "device_id": {"k":1, "k":2}, "st\u0061tus": "5", "humidity": "5", "timestamp": 5}'
    assert collect_rows(
        schema_drift_report(make_landing_files(spark, [body])), "field_name", "issue"
    ) == [
        ("device_id", "wrong_type"),
        ("humidity", "wrong_type"),
        ("temperature", "missing"),
        ("timestamp", "wrong_type"),
        ("x", "unknown"),
    ]


@pytest.mark.parametrize(
    "extra",
    [
        {"Humidity": "double"},
        {"a`b": "double"},
        {"_position": "string"},
        {"rpm": "int"},
    ],
)
def test_feed_schema_rejects_invalid_field_names_and_unsupported_types(extra):
    with pytest.raises(ValueError, match="plainly named field"):
        FeedSchema(extra)
