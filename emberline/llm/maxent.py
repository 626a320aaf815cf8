"""A hashed maximum-entropy language model with a class-factored (hierarchical) softmax.

Words are ranked by count and binned into classes of roughly equal probability. Each class is split evenly and
recursively until every leaf is a single word, so the tree depth grows with the vocabulary. P(word | history) is the
product of one softmax per level on the path to the word. Each logit is a unigram bias plus the weights of three
hashed features: the previous word, the previous two words, and the word before the previous one.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from emberline.llm.arrays import (
    RowAccumulator,
    blocks,
    column,
    pair_hash,
    concat_ranges,
    splitmix64,
)
from emberline.llm.text import Tokens, text_chunks, word_hashes
from emberline.llm.vocabulary import (
    RANKED_BYTES,
    Vocabulary,
    token_bucket_schema,
    bucket_tokens,
    lookup_ranks,
)
from emberline.session import get_shuffle_partitions
from emberline.sources.folders import materialize, scratch_scope

_NUM_FEATURES = 3
# A softmax predicts a class, a subclass or a word. Each kind has separate weights.
_KINDS = _CLASS, _SUBCLASS, _WORD = range(3)
_POSITION_BITS = 18
_TOKENS_PER_BATCH = 2**_POSITION_BITS
_ROWS_PER_BATCH = 2**12
_ROWS_PER_SUM = 2**16
_EXAMPLES_PER_ROW = 128
_TOKENS_PER_GRADIENT = 2**19
# Gradients are shuffled in blocks of this many weights.
_BLOCK_SIZE = 4096
# Damps the update to a weight until its feature has been seen about this many times.
_DAMPING = 4.0
_MAX_WEIGHT = 10.0


@dataclass(frozen=True)
class MaxEntSettings:
    """``width`` outcomes per softmax, ``2 ** hash_bits`` weight rows per feature, and the number of updates."""

    width: int = 32
    hash_bits: int = 13
    updates: int = 4

    def __post_init__(self):
        if self.width < 2:
            raise ValueError("a softmax needs a width of at least 2")


class _SoftmaxPaths(NamedTuple):
    """The softmax nodes on the paths to distinct words. ``options`` is an upper bound on a node's outcome count."""

    words: np.ndarray
    kinds: np.ndarray
    options: np.ndarray
    outcomes: np.ndarray
    salts: np.ndarray
    prior_rows: np.ndarray


class _SoftmaxBatch(NamedTuple):
    """Softmaxes of the same kind and width, each with a token position and a row index into every table."""

    kind: int
    positions: np.ndarray
    outcomes: np.ndarray
    priors: np.ndarray
    prior_rows: np.ndarray
    factors: np.ndarray
    active_rows: np.ndarray

    def scores(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield cache-sized slices with the unnormalized outcome scores and the normalizer of each softmax."""
        for block in blocks(len(self.outcomes), _ROWS_PER_BATCH):
            scores = self.priors.take(self.prior_rows[block], axis=0)
            for factors, rows in zip(self.factors, self.active_rows):
                scores *= factors.take(rows[block], axis=0)
            yield block, scores, np.einsum("ij->i", scores)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model over word ranks. Class c covers ranks ``[class_edges[c], class_edges[c + 1])``.

    Words with equal counts form runs of consecutive ranks, so the unigram mass of any range can be interpolated from
    the run boundaries (``run_edges``) and their cumulative mass (``mass_before``). ``factors`` stores exp(weight)
    by softmax kind, feature and hashed row, so softmax scores can be computed as products.
    """

    class_edges: np.ndarray
    run_edges: np.ndarray
    mass_before: np.ndarray
    factors: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, run_lengths: np.ndarray, settings: MaxEntSettings
    ) -> "MaxEnt":
        """Build a unigram model from descending positive ``counts``; ``run_lengths[i]`` words have ``counts[i]``."""
        run_edges = np.append(0.0, run_lengths.cumsum())
        mass_before = np.append(0.0, (counts * run_lengths).cumsum())
        edges = [0]
        for remaining_classes in range(settings.width, 0, -1):
            assigned_mass = np.interp(edges[-1], run_edges, mass_before)
            class_mass = (mass_before[-1] - assigned_mass) / remaining_classes
            edges.append(
                int(
                    np.ceil(
                        np.interp(assigned_mass + class_mass, mass_before, run_edges)
                    )
                )
            )
        factors = np.ones(
            (len(_KINDS), _NUM_FEATURES, 2**settings.hash_bits, settings.width),
            np.float32,
        )
        return cls(np.array(edges), run_edges, mass_before, factors)

    def log10_probabilities(
        self, histories: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(word | history) for each pair of history and word rank."""
        log_probs = np.zeros(len(ranks))
        for batch in self._softmaxes(histories, ranks):
            for block, scores, normalizers in batch.scores():
                target_scores = scores.take(
                    np.arange(0, scores.size, scores.shape[1]) + batch.outcomes[block]
                )
                np.add.at(
                    log_probs,
                    batch.positions[block],
                    np.log10(target_scores / normalizers).astype(float),
                )
        return log_probs

    @cached_property
    def _factors_by_width(self) -> dict[int, np.ndarray]:
        """The factors truncated to 2, 4, 8, ... columns, since most last-level softmaxes have few outcomes."""
        full_width = self.factors.shape[-1]
        widths = (
            min(2 << power, full_width)
            for power in range((full_width - 1).bit_length())
        )
        # All factors are 1 before the first update, so feature lookups can be skipped.
        factors = self.factors[:, :0] if (self.factors == 1).all() else self.factors
        return {width: np.ascontiguousarray(factors[..., :width]) for width in widths}

    def _priors(self, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.interp(edges, self.run_edges, self.mass_before)).astype(
            np.float32
        )

    def _choices(self, ranks: np.ndarray) -> tuple[_SoftmaxPaths, np.ndarray]:
        """Return the softmax paths and their prior table for ``ranks``, which must be in ascending order."""
        width = self.factors.shape[-1]
        edges = self.class_edges
        words = np.arange(len(ranks))
        outcomes = np.searchsorted(edges, ranks, side="right") - 1
        runs = np.searchsorted(self.run_edges, ranks, side="right") - 1
        levels = [
            np.broadcast_arrays(
                words, _CLASS, width, outcomes, pair_hash(edges[:1], edges[-1:]), 0
            )
        ]
        priors = [self._priors(edges[None])]
        starts = edges[outcomes]
        sizes = np.diff(edges)[outcomes]
        while len(active := np.flatnonzero(sizes > 1)):
            words = words[active]
            runs = runs[active]
            starts = starts[active]
            sizes = sizes[active]
            strides = (sizes + width - 1) // width
            ends = starts + sizes
            # Within a run of equal counts, ranges of the same size share a prior.
            run_starts = self.run_edges[runs]
            prior_starts = np.where(
                (run_starts <= starts) & (ends <= self.run_edges[runs + 1]),
                run_starts,
                starts,
            )
            is_new = np.append(
                True,
                (prior_starts[1:] != prior_starts[:-1]) | (sizes[1:] != sizes[:-1]),
            )
            prior_rows = sum(map(len, priors)) - 1 + is_new.cumsum()
            offsets = np.minimum(
                strides[is_new, None] * np.arange(width + 1), sizes[is_new, None]
            )
            priors.append(self._priors(prior_starts[is_new, None] + offsets))

            kinds = np.where(strides == 1, _WORD, _SUBCLASS)
            outcomes = (ranks[words] - starts) // strides
            levels.append(
                (
                    words,
                    kinds,
                    np.minimum(sizes, width),
                    outcomes,
                    pair_hash(starts, ends),
                    prior_rows,
                )
            )
            starts = starts + outcomes * strides
            sizes = np.minimum(strides, ends - starts)
        return _SoftmaxPaths(*map(np.concatenate, zip(*levels))), np.concatenate(priors)

    def _softmaxes(
        self, histories: np.ndarray, ranks: np.ndarray
    ) -> Iterator[_SoftmaxBatch]:
        """Yield the softmaxes on each token's path. Tokens are sorted so each path is computed once per block."""
        table_rows = self.factors.shape[2]
        widths = [*self._factors_by_width]
        width_idx = np.searchsorted(widths, np.arange(widths[-1] + 1))
        for block in blocks(len(ranks), _TOKENS_PER_BATCH):
            keys = np.sort(
                ranks[block].astype(np.int64) << _POSITION_BITS
                | np.arange(block.stop - block.start)
            )
            positions = (keys & (_TOKENS_PER_BATCH - 1)) + block.start
            sorted_ranks = keys >> _POSITION_BITS
            starts = np.flatnonzero(
                np.append(True, sorted_ranks[1:] != sorted_ranks[:-1])
            )
            word_counts, pairs = np.diff(starts, append=len(keys)), histories.take(
                positions
            )
            features = np.array(
                [
                    splitmix64(key).astype(np.int32)
                    for key in (pairs, pairs >> 32, pairs & 0xFFFFFFFF)
                ]
            )
            paths, priors = self._choices(sorted_ranks[starts])
            groups = width_idx[paths.options] * len(_KINDS) + paths.kinds
            for group in np.flatnonzero(np.bincount(groups)):
                width, kind, nodes = (
                    widths[group // len(_KINDS)],
                    group % len(_KINDS),
                    np.flatnonzero(groups == group),
                )
                group_priors = np.ascontiguousarray(priors[:, :width])
                factors = self._factors_by_width[width][kind]
                group_paths = _SoftmaxPaths(*(field[nodes] for field in paths))
                repeats = word_counts[group_paths.words]
                token_idx = concat_ranges(starts[group_paths.words], repeats)
                rows = features.take(token_idx, axis=1)
                rows += group_paths.salts.astype(np.int32).repeat(repeats)
                rows &= table_rows - 1
                outcomes = group_paths.outcomes.repeat(repeats)
                prior_rows = group_paths.prior_rows.repeat(repeats)
                yield _SoftmaxBatch(
                    kind,
                    positions.take(token_idx),
                    outcomes,
                    group_priors,
                    prior_rows,
                    factors,
                    rows,
                )

    def feature_counts(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Sum observed and expected counts per weight over (histories, ranks). Their difference is the gradient."""
        *_, table_rows, full_width = self.factors.shape
        observed = np.zeros(self.factors.shape)
        expected = np.zeros(self.factors.shape)
        accumulators = {}
        table_offsets = table_rows * np.arange(_NUM_FEATURES)[:, None]
        for batch in (
            batch
            for histories, ranks in examples
            for batch in self._softmaxes(histories, ranks)
        ):
            kind = batch.kind
            width = batch.priors.shape[1]
            rows = table_offsets + batch.active_rows
            np.add.at(
                observed[kind].ravel(),
                (rows * full_width + batch.outcomes).ravel(),
                1.0,
            )
            if (kind, width) not in accumulators:
                accumulators[kind, width] = RowAccumulator(
                    _NUM_FEATURES * table_rows, width, _NUM_FEATURES, _ROWS_PER_SUM
                )
            for block, scores, normalizers in batch.scores():
                scores /= normalizers[:, None]
                accumulators[kind, width].add(rows[:, block], scores)
        while accumulators:
            (kind, width), accumulator = accumulators.popitem()
            expected[kind, ..., :width] += accumulator.totals().reshape(
                _NUM_FEATURES, table_rows, width
            )
        observed = observed.ravel()
        expected = expected.ravel()
        for block in blocks(len(expected), _BLOCK_SIZE):
            if expected[block].any():
                yield _encode_block(
                    block.start, np.concatenate([observed[block], expected[block]])
                )

    def stepped(self, counts: pa.Table) -> "MaxEnt":
        """Return the model after a gradient ascent step, scaled per weight by feature mass as in iterative scaling."""
        weights = np.log(self.factors).ravel()
        for start, packed in zip(column(counts, "start"), counts["counts"].to_pylist()):
            observed, expected = np.frombuffer(packed, np.float32).reshape(2, -1)
            mass = (observed + expected) / 2 + _DAMPING
            weights[start : start + len(mass)] += (observed - expected) / (
                _NUM_FEATURES * mass
            )
        return replace(
            self,
            factors=np.exp(weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT)).reshape(
                self.factors.shape
            ),
        )


def hash_histories(tokens: Tokens, hashes: np.ndarray | None = None) -> np.ndarray:
    """For each token, pack the 32-bit hashes of the two preceding whole words into one 64-bit integer.

    Pass precomputed token ``hashes`` to avoid hashing them again.
    """
    prev_hashes = tokens.previous(
        (tokens.hashes() if hashes is None else hashes) >> np.uint64(32), 0
    )
    return (prev_hashes << np.uint64(32) | tokens.previous(prev_hashes, 0)).view(
        np.int64
    )


class Examples(NamedTuple):
    """Tokenized text ``rows``. ``listed`` indexes the ranked frequent tokens; ``rare`` indexes those not yet ranked."""

    rows: pa.RecordBatch
    tokens: Tokens
    hashes: np.ndarray
    histories: np.ndarray
    ranks: np.ndarray
    listed: np.ndarray
    rare: np.ndarray

    def rare_parcels(self, label_col: str, buckets: int) -> pa.RecordBatch:
        """Bucket the rare tokens, each with its ``word``, ``history`` and the ``label_col`` value of its row."""
        labels = np.repeat(column(self.rows, label_col), self.tokens.per_text)[
            self.rare
        ]
        rare = {
            "word": self.tokens.spellings.take(self.rare),
            "history": self.histories[self.rare],
            label_col: labels,
        }
        return bucket_tokens(pa.record_batch(rare), self.hashes[self.rare], buckets)


def extract_examples(
    batches: Iterator[pa.RecordBatch],
    frequent: pa.Array,
    chunk_bytes: int = RANKED_BYTES,
) -> Iterator[Examples]:
    """Tokenize each ``text``, compute token histories, and look up the ranks of ``frequent`` words."""
    frequent_hashes = np.append(word_hashes(frequent), np.uint64(0))
    for batch in batches:
        for rows, chunk in text_chunks(batch["text"], chunk_bytes):
            tokens = Tokens.split(chunk)
            ranks = lookup_ranks(frequent, tokens)
            frequent_idx = np.flatnonzero(ranks < len(frequent))
            rare_idx = np.flatnonzero(ranks == len(frequent))
            hashes = frequent_hashes[ranks]
            hashes[rare_idx] = tokens.hashes(rare_idx)
            yield Examples(
                batch[rows],
                tokens,
                hashes,
                hash_histories(tokens, hashes),
                ranks,
                frequent_idx,
                rare_idx,
            )


def _encode_block(start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "counts": [counts.astype(np.float32).tobytes()]}
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for start, packed in zip(batch["start"].to_pylist(), batch["counts"]):
            totals[start] += np.frombuffer(packed.as_buffer(), np.float32).astype(float)
    return (_encode_block(start, counts) for start, counts in totals.items())


def _bucket_rare_tokens(
    frequent: pa.Array, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        examples.rare_parcels("update", buckets)
        for examples in extract_examples(batches, frequent)
    )


def _pack_examples(tokens: pa.Table) -> pa.Table:
    """Group (history, rank) pairs by update and serialize them in blocks, one block per row."""
    pairs = np.column_stack([column(tokens, "history"), column(tokens, "rank")])
    updates = column(tokens, "update")
    rows = []
    for update in np.unique(updates):
        group = pairs.compress(updates == update, axis=0)
        rows += (
            {"update": update, "pairs": group[block].tobytes()}
            for block in blocks(len(group), _EXAMPLES_PER_ROW)
        )
    return pa.Table.from_pylist(
        rows, pa.schema({"update": pa.int64(), "pairs": tokens["word"].type})
    )


def _frequent_counts(
    model: Broadcast[MaxEnt], frequent: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Use smaller chunks to leave memory for the gradient.
    chunks = extract_examples(batches, frequent, RANKED_BYTES // 2)
    return model.value.feature_counts(
        (chunk.histories[chunk.listed], chunk.ranks[chunk.listed]) for chunk in chunks
    )


def _rare_counts(
    model: Broadcast[MaxEnt], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = _TOKENS_PER_BATCH // _EXAMPLES_PER_ROW
    packed = (
        batch["pairs"][rows].to_pylist()
        for batch in batches
        for rows in blocks(len(batch), rows_per_chunk)
    )
    return model.value.feature_counts(
        np.frombuffer(b"".join(rows), np.int64).reshape(-1, 2).T for rows in packed
    )


@scratch_scope()
def train(
    model: MaxEnt, texts: DataFrame, vocabulary: Vocabulary, updates: int
) -> MaxEnt:
    """Train for one epoch on ``texts`` (``text``), split into ``updates`` minibatches by a hash of the text.

    Ranks of frequent words are looked up map-side; the remaining tokens get theirs in one shuffle up front. Each
    task computes a partial gradient, and a shuffle sums these by block. Only the sum, which is no larger than the
    model, is collected to the driver. The result does not depend on the partitioning, apart from rounding.
    """
    if not updates:
        return model
    spark = texts.sparkSession
    schema = "start long, counts binary"
    frequent = vocabulary.frequent["word"]
    texts = texts.select("text", pmod(xxhash64("text"), lit(updates)).alias("update"))
    rare_df = texts.mapInArrow(
        partial(_bucket_rare_tokens, frequent, vocabulary.buckets),
        token_bucket_schema("history", "update"),
    )
    rare_df = vocabulary.look_up(
        rare_df, vocabulary.training_loads, _pack_examples, "update long, pairs binary"
    )
    rare_df = materialize(rare_df, "rare-tokens")
    # Each task emits a full-size gradient, so limit the tasks per minibatch, and use fewer for small minibatches.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // updates
    )
    num_tasks = min(
        num_tasks, 1 + vocabulary.tokens // (updates * _TOKENS_PER_GRADIENT)
    )
    num_rare_tasks = max(1, math.ceil(num_tasks * vocabulary.rare_share))
    for update in range(updates):
        in_batch = col("update") == update
        text_batch = texts.where(in_batch).coalesce(num_tasks)
        rare_batch = rare_df.where(in_batch).coalesce(num_rare_tasks)
        # Executors keep the data they receive on disk, so frequent and rare tasks share one broadcast of the weights.
        broadcast_model = spark.sparkContext.broadcast(model)
        partial_counts = rare_batch.mapInArrow(
            partial(_rare_counts, broadcast_model), schema
        ).union(
            text_batch.mapInArrow(
                partial(_frequent_counts, broadcast_model, frequent), schema
            )
        )
        model = model.stepped(
            partial_counts.repartition("start")
            .mapInArrow(_sum_blocks, schema)
            .toArrow()
        )
        broadcast_model.destroy()
    return model
