"""Tests for the effect of each corpus pipeline stage. The toxic words and the credential are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from emberline.llm.secret_scan import MASK
from emberline.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)

CLEAN, TOXIC = range(120), range(120, 160)
TOXIC_UNLABELLED, COPY, LEAK, SECRET = range(160, 164)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    question = generate_text(rng, 30)
    texts = [generate_text(rng, 50) for _ in CLEAN]
    texts += [
        f"{generate_text(rng, 20)} grumblewit {generate_text(rng, 20)} snarfed"
        for _ in [*TOXIC, TOXIC_UNLABELLED]
    ]
    texts += [
        texts[3].replace(" ", "\n"),
        f"{generate_text(rng, 20)} {question}",
        f"{generate_text(rng, 49)} password=made-up-123",
    ]
    docs = make_documents(
        spark, ({"text": text, "source": "abc"[i % 3]} for i, text in enumerate(texts))
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_stages_change_expected_documents_and_run_chains_them(spark, data_dir):
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), "stage")
        results.append(docs.collect())

    changed_ids = [
        {row.doc_id for row in set(before) - set(after)}
        for before, after in zip(results, results[1:-1])
    ]
    assert changed_ids == [{*TOXIC, TOXIC_UNLABELLED}, {COPY}, {LEAK}, {SECRET}]
    (masked,) = (row for row in results[-2] if row.doc_id == SECRET)
    assert masked.text.endswith(f" {MASK}")
    assert masked.n_chars == len(masked.text)

    word_counts = Counter(row.source for row in results[-1] for _ in tokenize(row.text))
    assert dict(word_counts) == pytest.approx(
        {"a": 6050 * 5 / 8, "b": 6050 * 2 / 8, "c": 6050 / 8}, abs=26
    )
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(results[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    duplicate_row = {"doc_id": 50, "text": "said twice"}
    null_id_row = {"doc_id": None, "text": "no id", "n_chars": None}
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, duplicate_row, duplicate_row, null_id_row]
        )
    )
    result = stage(spark, docs, data_dir)
    expected_dropped_ids = {
        "simhash_near_dedup": [1, 2, 50, None],
        "source_mixing": [0, 1, 2],
    }.get(name, [])
    assert result.columns[: len(docs.columns)] == docs.columns
    output_counts = Counter(row[: len(docs.columns)] for row in result.collect())
    assert output_counts <= Counter(docs.collect())
    assert Counter(
        row.doc_id for row in (Counter(docs.collect()) - output_counts).elements()
    ) == Counter(expected_dropped_ids)
    assert stage(spark, docs.limit(0), data_dir).collect() == []
