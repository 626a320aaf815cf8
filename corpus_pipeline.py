"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``labels`` and ``benchmark``.
All but the last preserve the input columns, including any extra ones. Every stage treats null text as empty,
processes text of any length without truncation, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from emberline.llm import decontamination, jobs, mixing, secret_scan, simhash, toxicity
from emberline.session import build_session
from emberline.sources.folders import materialize_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the rows it flags. Drops nothing without labels."""
    return toxicity.drop_toxic(docs, jobs.fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Blank texts form a single cluster, and rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each row's text. ``n_chars`` is recomputed only for masked texts."""
    n_chars = when(col("text").contains(secret_scan.MASK), length("text")).otherwise(
        col("n_chars")
    )
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, returning each document up to three times, numbered by ``epoch``.

    A null source is treated as its own source, and documents with no words are dropped.
    """
    return mixing.repeat_documents(docs, jobs.weighted_mixture(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet for the next to read."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_steps(
        jobs.read_corpus_table(spark, sf_dir, "documents"), steps, "corpus"
    )


def main() -> None:
    """Turn the documents of a data folder into a training mix."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--save", required=True, help="new folder to write the mix to, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
