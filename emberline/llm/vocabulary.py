"""Build a corpus vocabulary ranked by word frequency.

The full vocabulary stays in a table. Only the most frequent words are sent to the tasks; the rest are looked up
through a shuffle. To reduce Spark's per-row overhead, they are packed into one row of arrays per hash bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from emberline.llm.arrays import column, start_offsets
from emberline.llm.text import CHUNK_BYTES, Tokens, text_chunks, word_hashes
from emberline.session import get_shuffle_partitions
from emberline.sources.folders import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33
# Arrow rebuilds its index of the frequent words for every text chunk, so use large chunks to amortise the cost.
RANKED_BYTES = 4 * CHUNK_BYTES
_TOKENS_PER_BUCKET = 2**18
# Skewed buckets with more tokens than this are split, and their words are replicated to each part.
_TOKENS_PER_GROUP = 2**20
_CHUNKS_PER_COUNT = 16


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary ``table`` (``word``, ``count``, ``rank``), with its top-ranked words collected in ``frequent``.

    ``counts`` holds the distinct counts in descending order, and ``words`` the number of words with each count. Their
    last entry, and the last rank, is a placeholder with count 0 that represents all out-of-vocabulary (OOV) words.
    ``buckets`` is the number of hash buckets for words outside ``frequent``.
    """

    table: DataFrame
    frequent: pa.RecordBatch
    counts: np.ndarray
    words: np.ndarray
    buckets: int

    @property
    def tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return int(self.counts @ self.words)

    @property
    def types(self) -> int:
        """The number of distinct words in the corpus."""
        return int(self.words.sum()) - 1

    @property
    def rare_share(self) -> float:
        """The fraction of tokens not covered by the frequent words."""
        return 1 - column(self.frequent, "count").sum() / max(1, self.tokens)

    @property
    def training_loads(self) -> DataFrame:
        """Estimated training ``tokens`` per ``bucket``: the mean bucket size plus the highest rare-word count."""
        max_rare_count = self.counts[
            np.searchsorted(self.words.cumsum(), len(self.frequent), side="right")
        ]
        size = lit(int(self.tokens * self.rare_share / self.buckets + max_rare_count))
        return self.table.sparkSession.range(self.buckets).select(
            col("id").alias("bucket"), size.alias("tokens")
        )

    def look_up(
        self,
        bucketed: DataFrame,
        bucket_sizes: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Flatten :func:`bucket_tokens` output, add each word's ``count`` and ``rank``, and apply ``func`` per group.

        The input may contain rare and OOV words, but no frequent words. ``bucket_sizes`` gives the number of
        ``tokens`` in every ``bucket``.
        """
        splits = broadcast(
            bucket_sizes.select(
                "bucket", expr(f"1 + tokens DIV {_TOKENS_PER_GROUP} AS parts")
            )
        )
        words = self.table.where(col("rank") >= len(self.frequent)).mapInArrow(
            partial(_bucket_words, self.buckets), token_bucket_schema("count", "rank")
        )
        words = words.join(splits, "bucket").withColumn(
            "part", expr("explode(sequence(0, parts - 1))")
        )
        bucketed = bucketed.join(splits, "bucket").withColumn(
            "part", pmod(xxhash64(*bucketed.columns), "parts")
        )
        groups = self._grouped(bucketed).cogroup(self._grouped(words))
        oov_rank = self.types
        return groups.applyInArrow(
            lambda tokens, vocab: func(_with_ranks(tokens, vocab, oov_rank)), schema
        )

    def _grouped(self, bucketed: DataFrame) -> GroupedData:
        # Assign partitions explicitly: hashing so few keys would give some tasks several groups and others none.
        assigned = bucketed.drop("parts").withColumn(
            "task", expr(f"int((bucket + part) % {self.buckets})")
        )
        return assigned.repartitionById(self.buckets, "task").groupBy("task", "part")


def token_bucket_schema(*int_columns: str) -> str:
    """Return the DDL schema of :func:`bucket_tokens` output with the given extra integer columns."""
    return ", ".join(
        [
            "bucket long, tokens long, word array<binary>",
            *(f"{name} array<long>" for name in int_columns),
        ]
    )


def bucket_tokens(
    tokens: pa.RecordBatch, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket tokens (``word`` plus integer columns) by their word ``hashes`` into one row of arrays per bucket."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    sizes, tokens = np.bincount(bucket_ids), tokens.take(
        np.argsort(bucket_ids, kind="stable")
    )
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = np.append(0, sizes[nonempty_buckets].cumsum())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, tokens[name])
        for name in tokens.column_names
    }
    return pa.record_batch(
        {"bucket": nonempty_buckets, "tokens": sizes[nonempty_buckets], **arrays}
    )


def _bucket_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        bucket_tokens(batch, word_hashes(batch["word"]), buckets) for batch in batches
    )


def _flatten_buckets(bucketed: pa.Table) -> pa.Table:
    arrays = bucketed.drop_columns(["bucket", "tokens", "part", "task"])
    return pa.table(
        {name: pc.list_flatten(arrays[name]) for name in arrays.column_names}
    )


def _with_ranks(
    token_buckets: pa.Table, word_buckets: pa.Table, oov_rank: int
) -> pa.Table:
    tokens = _flatten_buckets(token_buckets)
    words = _flatten_buckets(word_buckets)
    matches = words.drop_columns("word").take(
        pc.index_in(tokens["word"], words["word"])
    )
    tokens = tokens.append_column("count", matches["count"].fill_null(0))
    return tokens.append_column("rank", matches["rank"].fill_null(oov_rank))


def lookup_ranks(words: pa.Array, tokens: Tokens) -> np.ndarray:
    """Return each token's index in ``words``, or ``len(words)`` if it is not found."""
    return (
        pc.index_in(tokens.spellings, words)
        .fill_null(len(words))
        .to_numpy()
        .astype(np.int64)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunks in batched(text_chunks(batch["text"]), _CHUNKS_PER_COUNT):
            words = pa.chunked_array(
                Tokens.split(chunk).spellings for _, chunk in chunks
            )
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "count"]
            )


def build_vocabulary(texts: DataFrame, frequent_words: int) -> Vocabulary:
    """Count the tokens in the ``text`` column and rank the words from 0 by descending count, then lexicographically."""
    counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
    )
    counts = materialize(
        counts.withColumn("id", monotonically_increasing_id()), "word-counts"
    )
    partition = shiftright("id", _POSITION_BITS).cast("int")
    position = col("id") % 2**_POSITION_BITS
    histogram = (
        counts.groupBy(partition.alias("partition"), "count")
        .agg(count("*").alias("words"))
        .toArrow()
    )

    sizes = np.bincount(
        column(histogram, "partition"), column(histogram, "words"), minlength=1
    ).astype(np.int64)
    partition_offsets = lit(start_offsets(sizes).tolist())
    table = counts.select(
        "word", "count", (partition_offsets[partition] + position).alias("rank")
    )
    frequent = table.where(col("rank") < frequent_words).toArrow().sort_by("rank")
    words_by_count = (
        histogram.group_by("count")
        .aggregate([("words", "sum")])
        .sort_by([("count", "descending")])
    )
    num_rare_tokens = int(
        column(histogram, "count") @ column(histogram, "words")
        - column(frequent, "count").sum()
    )
    return Vocabulary(
        table,
        pa.record_batch(
            {name: frequent[name].combine_chunks() for name in ("word", "count")}
        ),
        np.append(column(words_by_count, "count"), 0),
        np.append(column(words_by_count, "words_sum"), 1),
        max(
            get_shuffle_partitions(texts.sparkSession),
            num_rare_tokens // _TOKENS_PER_BUCKET,
        ),
    )
