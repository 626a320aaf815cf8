"""Tests that source mixing finds a minimum-cost flow and samples documents according to it."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from emberline.llm import jobs
from emberline.llm.mixing import (
    capped_targets,
    sample_mixture,
    repeat_documents,
    solve_min_cost_flow,
    compute_corpus_stats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)


def reference_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1000), max_size=8))
def test_capped_targets_match_iterative_redistribution(word_counts):
    sizes = {f"s{i}": size for i, size in enumerate(word_counts)}
    weights = dict(zip(sizes, itertools.cycle([5, 2, 1])))
    assert capped_targets(sizes, weights, sum(word_counts), 3) == pytest.approx(
        reference_redistributed_targets(sizes, weights), abs=1e-9
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sets(st.sampled_from("abc"), min_size=1), min_size=1, max_size=4),
    st.tuples(*[st.integers(0, 7)] * 3),
)
def test_solver_finds_min_cost_max_flow(memberships, demands):
    """With four words per pattern each word is one cost step, so drawing n words costs 1 + 2 + ... + n."""
    supplies = {tuple(sorted(sources)): 4 for sources in memberships}
    quotas = dict(zip("abc", demands))

    def compute_objective(loads) -> tuple[int, int]:
        return sum(loads), -sum(load * (load + 1) // 2 for load in loads)

    feasible_loads = {(0,) * len(supplies)}
    for source in Counter(quotas).elements():
        pattern_indices = [i for i, pattern in enumerate(supplies) if source in pattern]
        feasible_loads |= {
            (*prev[:i], prev[i] + 1, *prev[i + 1 :])
            for prev in feasible_loads
            for i in pattern_indices
            if prev[i] < 8
        }
    flows = solve_min_cost_flow(supplies, quotas, max_repeats=2)
    assert all(
        min(flow.values()) >= 0 and sum(flow.values()) <= quotas[source]
        for source, flow in flows.items()
    )
    loads = [sum(flows[source][pattern] for source in pattern) for pattern in supplies]
    assert compute_objective(loads) == max(map(compute_objective, feasible_loads))


def test_job_samples_each_source_to_within_one_document_of_target(spark, tmp_path):
    rng = random.Random(1)
    doc_counts = {"hot": 600, "Z": 6, "": 60, "～": 60, "\U0001f600": 60, None: 60}
    rows = [
        {"source": source, "text": generate_text(rng, rng.randrange(40))}
        for source in Counter(doc_counts).elements()
    ]
    rows += [{"source": "hot", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "wordless", "text": None}
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(jobs.source_mixture(spark, str(tmp_path)))

    source_order = ["", "Z", "hot", "wordless", "～", "\U0001f600", None]
    sizes = {
        source: sum(
            len(tokenize(row["text"])) for row in rows if row["source"] == source
        )
        for source in source_order
    }
    targets = reference_redistributed_targets(
        sizes, dict(zip(source_order, itertools.cycle([5, 2, 1])))
    )
    sampled_words = Counter()
    for doc_id, row in enumerate(rows):
        size, source = len(tokenize(row["text"])), row["source"]
        assert actual[doc_id][1:4] == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[doc_id].taken in {0, size, 2 * size, 3 * size}
        assert (
            abs(actual[doc_id].taken - size * targets[source] / max(1, sizes[source]))
            <= size
        )
        sampled_words[source] += actual[doc_id].taken
    assert dict(sampled_words) == pytest.approx(targets, abs=21)


def test_shared_documents_go_to_undersupplied_source_regardless_of_partitioning(
    spark, configure
):
    docs = spark.range(300).selectExpr(
        "id AS doc_id",
        "if(id < 200, array('web'), array('web', 'maths', 'web')) AS tags",
    )

    def collect_mixture(docs, seed=0):
        return collect_by_id(
            sample_mixture(
                compute_corpus_stats(docs, col("tags"), lit(10)),
                {"web": 1, "maths": 1},
                seed=seed,
            )
        )

    actual = collect_mixture(docs)
    copy_counts = Counter(
        (doc_id < 200, share.source)
        for doc_id, row in actual.items()
        for share in row.shares
        for _ in range(share.copies)
    )
    assert copy_counts == {(True, "web"): 150, (False, "maths"): 150}
    assert {row.copies for doc_id, row in actual.items() if doc_id >= 200} == {1, 2}
    configure("spark.sql.shuffle.partitions", 19)
    assert (
        collect_mixture(docs.repartition(5)) == actual != collect_mixture(docs, seed=1)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark, "two words").withColumn("epoch", lit("old"))
    mixture = sample_mixture(
        compute_corpus_stats(docs, array("source"), lit(2)), {None: 1}, budget=2
    )
    assert [row.copies for row in mixture.collect()] == [2] * 4
    repeated = repeat_documents(docs, mixture)
    assert repeated.columns == docs.columns
    assert Counter(row.epoch for row in repeated.collect()) == {1: 4, 2: 4}


def test_skips_documents_without_weighted_source_and_rejects_too_many_patterns(spark):
    docs = spark.createDataFrame(
        [(0, None), (1, []), (2, ["unweighted"]), (3, ["a"])],
        "doc_id long, tags array<string>",
    )
    actual = collect_by_id(
        sample_mixture(compute_corpus_stats(docs, col("tags"), lit(5)), {"a": 1})
    )
    assert [actual[doc_id].copies for doc_id in range(4)] == [0, 0, 0, 3]
    with pytest.raises(ValueError, match="combinations of sources"):
        compute_corpus_stats(docs, col("tags"), lit(5), max_patterns=2)
