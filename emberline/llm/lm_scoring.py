"""Score texts by their probability under a language model of the corpus. Low-quality text scores low per token.

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. The model predicts every
training word plus one out-of-vocabulary (OOV) token, and is initialized from add-one smoothed counts. Frequent words
are scored map-side; the remaining tokens are shuffled with their histories and then scored in the same way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    monotonically_increasing_id,
)

from emberline.llm.arrays import column
from emberline.llm.maxent import MaxEnt, MaxEntSettings, extract_examples, train
from emberline.llm.vocabulary import Vocabulary, build_vocabulary, token_bucket_schema
from emberline.sources.folders import materialize

_PARTIAL_SCORES_SCHEMA = (
    "row long, n_tokens long, n_frequent long, frequent_logs double, model_logs double, "
    f"rare array<struct<{token_bucket_schema('history', 'row')}>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its full training ``vocabulary`` and its token and type counts."""

    maxent: MaxEnt
    vocabulary: Vocabulary
    tokens: int
    types: int

    @property
    def mass(self) -> int:
        """The sum of the add-one smoothed counts, including the OOV token."""
        return self.tokens + self.types + 1


def train_language_model(
    docs: DataFrame,
    settings: MaxEntSettings = MaxEntSettings(),
    frequent_words: int = 65_536,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    ``frequent_words`` limits the vocabulary each task holds in memory and does not affect scores. Empty input gives
    a model in which every token is OOV, with probability 1.
    """
    texts = docs.select("text")
    vocabulary = build_vocabulary(texts, frequent_words)
    unigram_model = MaxEnt.from_counts(
        vocabulary.counts + 1, vocabulary.words, settings
    )
    maxent = train(unigram_model, texts, vocabulary, settings.updates)
    return LanguageModel(maxent, vocabulary, vocabulary.tokens, vocabulary.types)


def _score_frequent(
    maxent: Broadcast[MaxEnt],
    frequent: pa.RecordBatch,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text's frequent words. Rare tokens are bucketed, and the buckets spread across the chunk's rows."""
    log_counts = np.append(np.log10(column(frequent, "count") + 1), 0)
    for chunk in extract_examples(batches, frequent["word"]):
        tokens = chunk.tokens
        ranks = chunk.ranks
        frequent_idx = chunk.listed
        rare_buckets = chunk.rare_parcels("row", buckets).to_struct_array()
        offsets = np.arange(len(chunk.rows) + 1) * len(rare_buckets) // len(chunk.rows)
        log_probs = np.zeros(len(ranks))
        log_probs[frequent_idx] = maxent.value.log10_probabilities(
            chunk.histories[frequent_idx], ranks[frequent_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk.rows["doc_id"],
                "row": chunk.rows["row"],
                "n_tokens": tokens.per_text,
                "n_frequent": tokens.total((ranks < len(frequent)).astype(np.int64)),
                "frequent_logs": tokens.total(log_counts[ranks]),
                "model_logs": tokens.total(log_probs),
                "rare": pa.ListArray.from_arrays(offsets, rare_buckets),
            }
        )


def _score_rare(maxent: Broadcast[MaxEnt], tokens: pa.Table) -> pa.Table:
    counts = column(tokens, "count")
    return pa.table(
        {
            "row": tokens["row"],
            "n_rare": (counts > 0).astype(np.int64),
            "rare_logs": np.log10(counts + 1),
            "rare_model_logs": maxent.value.log10_probabilities(
                column(tokens, "history"), column(tokens, "rank")
            ),
        }
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the baseline from an add-one
    smoothed unigram model over the same vocabulary. ``n_known`` counts the tokens seen in training. A null or empty
    text has only the end-of-text token. Rows with null or duplicate ids are scored independently, other columns are
    ignored, and empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text", monotonically_increasing_id().alias("row"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {_PARTIAL_SCORES_SCHEMA}"
    maxent = docs.sparkSession.sparkContext.broadcast(model.maxent)
    vocabulary = model.vocabulary
    scored = texts.mapInArrow(
        partial(_score_frequent, maxent, vocabulary.frequent, vocabulary.buckets),
        schema,
    )
    scored = materialize(scored, "scored")
    sizes = scored.select(col("rare.bucket"), col("rare.tokens")).select(
        inline(arrays_zip("bucket", "tokens"))
    )
    rare_scores = vocabulary.look_up(
        scored.select(inline("rare")),
        sizes.groupBy("bucket").agg(F.sum("tokens").alias("tokens")),
        partial(_score_rare, maxent),
        "row long, n_rare long, rare_logs double, rare_model_logs double",
    )
    rare_scores = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in rare_scores.columns[1:])
    )
    return (
        scored.join(rare_scores, "row", "left")
        .fillna(0, ["n_rare", "rare_logs", "rare_model_logs"])
        .select(
            "doc_id",
            "n_tokens",
            expr("n_frequent + n_rare AS n_known"),
            (
                expr("frequent_logs + rare_logs")
                - col("n_tokens") * math.log10(model.mass)
            ).alias("base_score"),
            expr("model_logs + rare_model_logs AS score"),
        )
    )
