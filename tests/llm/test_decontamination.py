"""Tests that the q-gram filter has no false negatives relative to a full alignment. Edited passages are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from emberline.llm import decontamination
from emberline.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from emberline.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    chars = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.minimum(
            row + 1, np.append(len(passage), row[:-1] + (chars != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", text[pos] + "q"]) + text[pos + 1 :]
    return text


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(passage_chars=30, error_rate=0.2, q=3, min_chars=6)]
)
def test_matches_and_edit_distances_agree_with_full_alignment(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    passages = [
        generate_text(rng, 40)[: rng.randint(rule.min_chars, rule.passage_chars)]
        for _ in range(8)
    ] + ["ab" * 12]
    texts = [
        "",
        "ab" * 300,
        passages[0][: len(passages[0]) // 2],
        passages[0][len(passages[0]) // 2 :],
    ]
    for _ in range(150):
        leak = apply_random_edits(rng, rng.choice(passages) + "zzzz", rng.randrange(10))
        texts.append(
            generate_text(rng, rng.choice([0, 9]))
            + leak[:-4]
            + generate_text(rng, rng.choice([0, 9]))
        )

    actual = {}
    for text_idx, passage_idx, edits in PassageIndex(passages, rule).matches(texts):
        actual[text_idx, passage_idx] = min(
            edits, actual.get((text_idx, passage_idx), edits)
        )
    budgets = rule.edit_budget(np.array(list(map(len, passages))))
    distances = {
        (t, p): substring_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= budgets[pair[1]]
    }
    assert any(
        edits == budgets[passage_idx] > 1 for (_, passage_idx), edits in actual.items()
    )


@pytest.mark.parametrize("index_passages", [8, 20_000])
def test_detects_full_partial_reformatted_and_edited_leaks_and_keeps_clean_texts(
    spark, index_passages
):
    rng = random.Random(2)
    items = [
        generate_text(rng, 60),
        generate_text(rng, 60),
        "What is the airspeed of a swallow?",
        "too short",
        "",
        None,
    ]
    leaks = {
        f"{generate_text(rng, 60_000)} {items[0]}": [0],
        f"{generate_text(rng, 9)} {items[1][70:190]} {generate_text(rng, 9)}": [1],
        items[0].upper().replace(" ", ",\n  "): [0],
        apply_random_edits(rng, items[1], 12)
        + " what IS the air-speed of a swallow": [1, 2],
    }
    expected = leaks | dict.fromkeys(
        [
            *EDGE_CASE_TEXTS,
            "this is too short",
            items[0][:40],
            generate_text(rng, 5000),
        ],
        [],
    )
    docs = make_documents(spark, expected)
    benchmark = make_benchmark(spark, items)
    actual = collect_by_id(
        find_contamination(
            docs, benchmark.union(benchmark), index_passages=index_passages
        )
    )
    assert [
        [match.item_id for match in actual[doc_id].matches]
        for doc_id in range(len(expected))
    ] == [*expected.values()]
    assert actual[0].matches == [(0, 0, 80)]
    clean_rows = collect_by_id(
        drop_contaminated(docs, benchmark, index_passages=index_passages)
    )
    assert set(clean_rows) == set(range(len(leaks), len(expected)))


def test_detects_copied_passage_at_any_item_offset(spark):
    item = "".join(random.Random(5).choices(string.ascii_lowercase, k=330))
    docs = make_documents(
        spark, [f"12345 {item[start : start + 80]} 67890" for start in range(251)]
    )
    assert [
        row.matches
        for row in find_contamination(docs, make_benchmark(spark, [item])).collect()
    ] == [[(0, 0, 80)]] * 251


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(passage_chars=30, error_rate=0.2, q=3, min_chars=6)]
)
def test_edited_excerpt_matches_agree_with_full_alignment_of_every_passage(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, size = random.Random(6), rule.passage_chars
    item = generate_text(rng, 80)[: 2 * size + 9]
    passages = [item[start : start + size] for start in range(len(item) - size + 1)]
    texts = [
        generate_text(rng, rng.choice([0, 3]))
        + apply_random_edits(rng, rng.choice(passages), rng.randrange(13))
        for _ in range(20)
    ]

    actual = {}
    for text_idx, _, edits in PassageIndex(rule.sections(item), rule).matches(texts):
        actual[text_idx] = min(edits, actual.get(text_idx, edits))
    distances = [
        min(substring_edit_distance(passage, text) for passage in passages)
        for text in texts
    ]
    assert actual == {
        text_idx: edits
        for text_idx, edits in enumerate(distances)
        if edits <= size * rule.error_rate
    }
    assert 0 < len(actual) < len(texts)


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_benchmark(spark):
    item = generate_text(random.Random(3), 30)
    docs = make_edge_case_documents(spark, item)
    assert [
        len(row.matches)
        for row in find_contamination(
            docs, make_benchmark(spark, [item, item])
        ).collect()
    ] == [2] * 4
    assert (
        drop_contaminated(docs, make_benchmark(spark, [])).collect() == docs.collect()
    )


def test_multi_pass_scan_handles_edge_case_rows_without_materializing_text(
    spark, monkeypatch
):
    materialized_columns = set()

    def spy_materialize(df, purpose):
        materialized_columns.update(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    rng = random.Random(4)
    items = [generate_text(rng, 12) for _ in range(6)]
    docs = (
        make_edge_case_documents(spark, " ".join(items))
        .union(make_edge_case_documents(spark, None))
        .union(make_edge_case_documents(spark, "clean"))
    )
    docs = docs.withColumns(dict.fromkeys(["digest", "more", "leak"], lit(1)))
    benchmark = make_benchmark(spark, items)
    actual = find_contamination(docs, benchmark, index_passages=2).collect()
    assert sorted(len(row.matches) for row in actual) == [0] * 8 + [6] * 4
    clean_rows = drop_contaminated(docs, benchmark, index_passages=2).collect()
    assert sorted(clean_rows, key=repr) == sorted(docs.collect()[4:], key=repr)
    assert "digest" in materialized_columns and "text" not in materialized_columns


def test_rejects_rule_that_allows_filter_false_negatives():
    with pytest.raises(ValueError, match="destroy every q-gram"):
        MatchRule(error_rate=0.2)
