"""Tests that license name matches agree with a naive word search and notice matching tolerates small edits."""

import random
import re

import pytest

from emberline.llm import jobs
from emberline.llm.license_scan import find_licenses
from emberline.llm.license_templates import NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def collect_matches(spark, texts, **options) -> list[list]:
    rows_by_id = collect_by_id(find_licenses(make_documents(spark, texts), **options))
    return [rows_by_id[doc_id].matches for doc_id in range(len(texts))]


def test_job_reports_every_license_name_occurrence(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "GNU General",
        "public",
        "Public License",
        "license",
        "Apache",
        "MIT",
        "MİT",
        "cc",
        "BY",
        "é",
        "2",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "-", "_\n", "", " "])
            for _ in range(40)
        )
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(rng, 50_000)} {'cc by ' * 3000}"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(jobs.license_labels(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        occurrences = [
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts, labels, row = (
            [start for start, _ in occurrences],
            sorted({label for _, label in occurrences}),
            actual[doc_id],
        )
        assert row[1:6] == (
            len(words),
            len(occurrences),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert row.score == bool(occurrences)
    assert {
        label for row in actual.values() for label in row.base_labels.split(",")
    } == {"", *LICENSE_NAMES.values()}


def test_detects_every_notice_in_comments_and_distinguishes_similar_notices(spark):
    texts = [
        "some code # " + re.sub("[{}]", "", notice.text).upper().replace(" ", "\n# ")
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, collect_matches(spark, texts)):
        assert [
            (match.label, match.coverage) for match in matches if match.kind == "notice"
        ] == [(notice.label, 1.0)]


@pytest.mark.parametrize("others", [[], ["alpha beta"] * 30, ["gamma delta"] * 30])
def test_match_requires_key_phrases_and_minimum_coverage_regardless_of_corpus(
    spark, others
):
    template = Template(
        "test",
        "one two {alpha beta gamma delta} three four five six {key phrase} seven eight nine",
    )
    expected = {
        "one two alpha beta gamma delta three four five six key phrase seven eight nine": 1.0,
        "one two alpha beta gamma delta three x y z four five six key phrase seven eight nine": 1.0,
        "alpha beta gamma delta three four six key phrase seven eight nine": 0.8,
        "alpha beta gamma delta three four six key phrase seven eight": None,
        "one two alpha beta gamma delta three four five six key x phrase seven eight nine": None,
        "one two alpha beta x gamma delta three four five six key phrase seven eight nine": None,
        "one two alpha beta gamma delta x x x x x three four five six key phrase seven eight nine": None,
    }
    actual = collect_matches(spark, [*expected, *others], templates=[template])[
        : len(expected)
    ]
    assert [[match.coverage for match in matches] for matches in actual] == [
        [c] if c else [] for c in expected.values()
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    actual = find_licenses(
        make_edge_case_documents(spark, "Released under the MIT License.")
    ).collect()
    assert [row[1:] for row in actual] == [(5, [(3, "mit", "name", 1.0)])] * 4


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        find_licenses(make_documents(spark, []), [Template("vague", "any words {}")])
