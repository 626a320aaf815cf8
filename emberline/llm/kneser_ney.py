"""Two pruned Kneser-Ney models, one per class, with a shared backoff distribution.

Tokens are word pieces, so an inflection unseen in training still shares its stem with known words. Both unigrams
and bigrams use continuation counts: an n-gram counts once per distinct preceding piece. Duplicate documents
therefore do not affect the counts.

Class-specific estimates are kept only for n-grams whose rates differ significantly between the classes. Rare or
neutral n-grams back off to the pooled counts, so their sampling noise is identical in both models and cancels in
the likelihood ratio. Bigrams whose context is missing from one class also back off, since there is no estimate
to compare against.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
)

from emberline.llm.arrays import HashIndex, column, pair_hash
from emberline.llm.text import PUNCTUATION_TABLE, Tokens, text_chunks
from emberline.sources.folders import materialize, scratch_scope

DISCOUNT = 0.75
PIECE_CHARS = 5
# Number of hash buckets used to pool pieces that have no class-specific estimate.
SHARED_BUCKETS = 2**18
_START_TOKEN = 0
_COUNT_COLUMNS = ("count_0", "count_1")
_TYPE_COLUMNS = ("types_0", "types_1")


def _pieces(texts: list[bytes]) -> tuple[Tokens, np.ndarray]:
    tokens = Tokens.split(texts, PUNCTUATION_TABLE, PIECE_CHARS)
    return tokens, tokens.hashes()


def _hashes(table: pa.Table, name: str) -> np.ndarray:
    return column(table, name).view(np.uint64)


def _stack_class_columns(table: pa.Table, names: tuple[str, str]) -> np.ndarray:
    return np.array([column(table, name) for name in names], float)


def _interpolate_probabilities(
    counts: np.ndarray, totals: np.ndarray, types: np.ndarray, lower_order: np.ndarray
) -> np.ndarray:
    """Apply absolute discounting and interpolate with ``lower_order``, which is used alone for unseen contexts."""
    interpolated = (
        np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types * lower_order
    ) / np.maximum(totals, 1)
    return np.where(totals > 0, interpolated, lower_order)


class ClassModels:
    """The two class models in backoff form. Probability arrays have one row per class."""

    def __init__(
        self,
        totals: pa.Table,
        pieces: pa.Table,
        shared: pa.Table,
        pairs: pa.Table,
        contexts: pa.Table,
    ):
        counts = _stack_class_columns(pieces, _COUNT_COLUMNS)
        pooled = np.full(
            SHARED_BUCKETS, (1 + shared.num_rows) * DISCOUNT / SHARED_BUCKETS
        )
        pooled[column(shared, "bucket")] += column(shared, "count") - DISCOUNT
        backoff = counts.sum(axis=0) / (counts.sum() + pooled.sum())
        probs = _interpolate_probabilities(
            counts,
            _stack_class_columns(totals, _COUNT_COLUMNS),
            _stack_class_columns(totals, _TYPE_COLUMNS),
            backoff,
        )
        self._pieces = HashIndex(_hashes(pieces, "piece"))
        self._piece_logs = np.log(probs)
        self._shared_logs = np.log(pooled / pooled.sum())
        self._shared_weights = np.log1p(-probs.sum(axis=1, keepdims=True))

        self._contexts = HashIndex(_hashes(contexts, "context"))
        pair_indices, context_indices = self._contexts.find(_hashes(pairs, "context"))
        pairs = pairs.take(pair_indices)
        context_stats = contexts.take(context_indices)
        lower_order = np.exp(self._without_context(_hashes(pairs, "piece")))
        probs = _interpolate_probabilities(
            _stack_class_columns(pairs, _COUNT_COLUMNS),
            _stack_class_columns(context_stats, _COUNT_COLUMNS),
            _stack_class_columns(context_stats, _TYPE_COLUMNS),
            lower_order,
        )
        self._pairs = HashIndex(
            pair_hash(_hashes(pairs, "context"), _hashes(pairs, "piece"))
        )
        self._pair_logs = np.log(probs)

        def log_remaining_mass(class_probs: np.ndarray) -> np.ndarray:
            return np.log1p(
                -np.array(
                    [
                        np.bincount(context_indices, row, contexts.num_rows)
                        for row in class_probs
                    ]
                )
            )

        self._backoff_weights = log_remaining_mass(probs) - log_remaining_mass(
            lower_order
        )

    def log_probabilities(self, contexts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each hashed piece given the preceding piece."""
        log_probs = self._without_context(pieces)
        context_hits, indices = self._contexts.find(contexts)
        log_probs[:, context_hits] += self._backoff_weights[:, indices]
        pair_hits, indices = self._pairs.find(
            pair_hash(contexts[context_hits], pieces[context_hits])
        )
        log_probs[:, context_hits[pair_hits]] = self._pair_logs[:, indices]
        return log_probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per piece, including the end-of-text token."""
        means = np.zeros((2, len(texts)))
        for rows, chunk in text_chunks(texts):
            tokens, pieces = _pieces(chunk)
            log_probs = self.log_probabilities(
                tokens.previous(pieces, _START_TOKEN), pieces
            )
            means[:, rows] = tokens.total(log_probs) / tokens.per_text
        return means

    def _without_context(self, pieces: np.ndarray) -> np.ndarray:
        log_probs = (
            self._shared_weights
            + self._shared_logs[pieces.view(np.int64) & (SHARED_BUCKETS - 1)]
        )
        piece_hits, indices = self._pieces.find(pieces)
        log_probs[:, piece_hits] = self._piece_logs[:, indices]
        return log_probs


def _extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in text_chunks(batch["text"]):
            tokens, pieces = _pieces(chunk)
            contexts = tokens.previous(pieces, _START_TOKEN)
            yield pa.record_batch(
                {
                    "label": np.repeat(column(batch, "label")[rows], tokens.per_text),
                    "before": tokens.previous(contexts, _START_TOKEN).astype(np.int32),
                    "context": contexts.view(np.int64),
                    "piece": pieces.view(np.int64),
                }
            )


def _count_and_type_aggregates() -> list[Column]:
    sums = [coalesce(F.sum(count), lit(0)).alias(count) for count in _COUNT_COLUMNS]
    return sums + [
        count_if(col(count) > 0).alias(types)
        for count, types in zip(_COUNT_COLUMNS, _TYPE_COLUMNS)
    ]


def _select_discriminative_ngrams(
    ngrams: DataFrame, min_ratio: float, limit: int
) -> DataFrame:
    """Return the top ``limit`` n-grams whose class rates differ by a factor of at least ``min_ratio``.

    The difference must also be significant after correcting for multiple comparisons.
    """
    *totals, num_ngrams = ngrams.agg(
        *(F.sum(count) for count in _COUNT_COLUMNS), F.count("*")
    ).first()
    if not all(totals):
        return ngrams.limit(0)
    counts = [col(count) for count in _COUNT_COLUMNS]
    rates = [count / total for count, total in zip(counts, totals)]
    pooled_rate = sum(counts) / sum(totals)
    llr = sum(
        coalesce(count * log(rate / pooled_rate), lit(0))
        for count, rate in zip(counts, rates)
    )
    significant = ngrams.where(
        (llr > math.log(num_ngrams)) & (greatest(*rates) >= min_ratio * least(*rates))
    )
    return materialize(
        significant.orderBy(llr.desc(), *ngrams.columns).limit(limit), "telling-ngrams"
    )


def fit_class_models(
    examples: DataFrame, min_ratio: float = 4.0, max_ngrams: int = 250_000
) -> ClassModels:
    """Count n-grams in ``examples`` (``text``, boolean ``label``) on the cluster and return the two pruned models.

    The models hold at most ``max_ngrams`` unigrams and ``max_ngrams`` bigrams, regardless of input size. They are
    identical if either class has no examples.
    """
    with scratch_scope():
        trigrams = examples.select("text", "label").mapInArrow(
            _extract_ngrams, "label boolean, before int, context long, piece long"
        )
        label_counts = [
            expr("count_if(NOT label) AS count_0"),
            expr("count_if(label) AS count_1"),
        ]
        bigrams = materialize(
            trigrams.distinct().groupBy("context", "piece").agg(*label_counts), "pairs"
        )
        unigrams = bigrams.groupBy("piece").agg(
            *(count_if(col(count) > 0).alias(count) for count in _COUNT_COLUMNS)
        )
        unigrams = materialize(unigrams, "pieces")

        top_unigrams, top_bigrams = (
            _select_discriminative_ngrams(ngrams, min_ratio, max_ngrams)
            for ngrams in (unigrams, bigrams)
        )
        shared = (
            unigrams.join(broadcast(top_unigrams), "piece", "left_anti")
            .groupBy(pmod("piece", lit(SHARED_BUCKETS)).alias("bucket"))
            .agg(expr("sum(count_0 + count_1) AS count"))
        )
        contexts = (
            bigrams.join(broadcast(top_bigrams), "context", "left_semi")
            .groupBy("context")
            .agg(*_count_and_type_aggregates())
            .where("count_0 > 0 AND count_1 > 0")
        )
        tables = (
            unigrams.agg(*_count_and_type_aggregates()),
            top_unigrams,
            shared,
            top_bigrams,
            contexts,
        )
        return ClassModels(*(table.toArrow() for table in tables))
