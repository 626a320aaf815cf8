"""Tests that run the jobs on sample and empty tables."""

import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from emberline.llm import jobs, license_scan
from tests.compare import assert_same_rows

JOBS = {
    jobs.embedding_near_duplicates: "embeddings",
    jobs.secret_spans: "documents",
    jobs.toxicity_scores: "documents",
    jobs.language_model_scores: "documents",
    jobs.warc_round_trip: "pages",
    jobs.benchmark_contamination: "documents",
    jobs.simhash_near_duplicates: "documents",
    jobs.license_labels: "documents",
    jobs.source_mixture: "documents",
}


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "embeddings", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row(spark, small_dir, no_rows_dir, job):
    result = job(spark, small_dir)
    empty_result = job(spark, no_rows_dir)
    key = result.columns[0]
    assert_same_rows(
        result.toArrow().select([key]),
        pq.read_table(f"{small_dir}/{JOBS[job]}.parquet", columns=[key]),
    )
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)


@pytest.mark.parametrize("job", [jobs.secret_spans, jobs.license_labels])
def test_scan_plans_have_no_python_operators(
    spark, small_dir, job, monkeypatch, capsys
):
    monkeypatch.setattr(license_scan, "materialize", lambda df, _: df)
    job(spark, small_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    scores = jobs.toxicity_scores(spark, medium_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out)
    true_positives = sum(row.predicted * row.toxic for row in held_out)
    assert (
        true_positives
        >= 0.8
        * max(
            sum(row.predicted for row in held_out), sum(row.toxic for row in held_out)
        )
        > 0
    )

    Path(tmp_path, "documents.parquet").symlink_to(
        Path(medium_dir, "documents.parquet")
    )
    flipped_label = when(
        jobs.held_out(jobs.TOXICITY_FOLDS), 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = jobs.language_model_scores(spark, medium_dir).collect()
    held_out = [row for row in scores if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
