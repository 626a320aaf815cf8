"""Corpus jobs. Each applies one operator with production settings to a full table in a data directory."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from emberline.llm import (
    decontamination,
    embedding_dedup,
    license_scan,
    lm_scoring,
    mixing,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from emberline.llm.license_templates import NAME
from emberline.llm.text import word_count
from emberline.sources.folders import create_scratch_path

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold held out from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``docs`` that have labels in ``data_dir``, excluding the held-out fold."""
    return toxicity.train_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").where(~held_out(TOXICITY_FOLDS)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within a Hamming distance of four."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", expr("doc_id = component_id AS kept")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the similarity of its best-matching passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, match -> string(match.item_id)), ',') AS items",
        "coalesce(array_max(transform(matches, match -> 1 - match.edits / match.length)), 0) AS similarity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts and spans per document, with a digest of the rule-based matches for comparing scans."""
    scan_results = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.kind != secret_scan.ENTROPY)
    return scan_results.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in secret_scan.RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.ENTROPY),
    )


def weighted_mixture(docs: DataFrame) -> DataFrame:
    """Resample documents by their single ``source`` using :data:`SOURCE_WEIGHTS`, preserving the total word count."""
    stats = mixing.compute_corpus_stats(docs, array("source"), word_count("text"))
    return mixing.sample_mixture(
        stats, dict(zip(stats.source_sizes(), itertools.cycle(SOURCE_WEIGHTS)))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    return weighted_mixture(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "size * copies AS taken",
        "shares[0].source AS source",
        "copies",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings by cosine similarity within each label, and mark the smallest id per group as ``kept``."""
    groups = embedding_dedup.group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups.selectExpr(
        "vec_id",
        "n_links",
        "component_id",
        "vec_id = component_id AS kept",
        "audited_recall",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model and score every document, holding out one seventh to measure generalisation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = lm_scoring.train_language_model(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back through the index, and return the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_path = out_dir or create_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_path)
    records = warc.read_archive(
        pages.select(warc.capture_prefix("url", "page_id")), archive_path
    )
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences matched by name (the base columns) or by notice text."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match.kind == NAME)
    return license_scan.find_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )
