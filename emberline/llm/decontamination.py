"""Detect benchmark contamination in documents, including reformatted, edited and partial copies.

Texts are lowercased, and punctuation and whitespace are collapsed to single spaces. A passage may start at any
character of a benchmark item; the index stores longer sections so that overlapping passages share their q-grams.
By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the text, all on k + 1 adjacent diagonals. The search therefore counts shared q-grams in overlapping
bands of diagonals, and aligns only the candidate passages that reach this threshold in a band.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from emberline.llm.arrays import blocks, concat_ranges, slice_by_weight, start_offsets
from emberline.llm.text import PUNCTUATION_TABLE, text_chunks
from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize

_CHUNK_BYTES = 2**18
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**13
# Padding between concatenated texts. It is not a valid code point, so it never matches a character.
_GAP = 0xFFFFFFFF
_MATCH = pa.struct(
    [("item_id", pa.int64()), ("edits", pa.int32()), ("length", pa.int32())]
)


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: ``passage_chars`` consecutive characters of an item, with an edit rate up to ``error_rate``.

    A passage starts at every character, so a copy is detected at any offset in the item. A shorter item is a single
    passage, with edits capped so that at least one q-gram stays intact. Items shorter than ``min_chars`` are
    skipped because they could match by chance.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("need 0 < q <= min_chars <= passage_chars")
        if (
            not 0
            <= int(self.passage_chars * self.error_rate)
            < self.passage_chars // self.q
        ):
            raise ValueError(
                "so many edits could destroy every q-gram: lower q or error_rate"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(int), lengths // self.q - 1
        )

    def sections(self, item_text: str) -> list[str]:
        """Split a normalised item into overlapping sections, with each passage fully contained in exactly one."""
        if len(item_text) < self.min_chars:
            return []
        starts = range(
            0, max(0, len(item_text) - self.passage_chars) + 1, self.passage_chars
        )
        return [
            item_text[start : start + 2 * self.passage_chars - 1] for start in starts
        ]


def normalise_text(text: bytes) -> str:
    """Lowercase UTF-8 text and collapse each run of ASCII punctuation and whitespace to a single space."""
    return (
        b" ".join(text.translate(PUNCTUATION_TABLE).split())
        .decode(errors="replace")
        .lower()
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _cumulative_shared_qgrams(
    patterns: np.ndarray, windows: np.ndarray, q: int
) -> np.ndarray:
    """Return prefix counts of each pattern's q-grams that occur within the band of its longer text window."""
    patterns = patterns.T.copy()
    windows = windows.T.copy()
    is_shared = np.zeros((len(patterns) - q + 2, patterns.shape[1]), bool)
    for diagonal in range(len(windows) - len(patterns) + 1):
        equal = patterns == windows[diagonal : diagonal + len(patterns)]
        is_shared[1:] |= reduce(
            np.logical_and,
            (equal[shift : shift + len(is_shared) - 1] for shift in range(q)),
        )
    return is_shared.cumsum(axis=0, dtype=np.int32).T


class PassageIndex:
    """Inverted index of the hashed q-grams in benchmark sections.

    ``lengths`` holds the passage length of each section. Hash collisions add work but do not affect results.
    """

    def __init__(self, sections: list[str], rule: MatchRule):
        self._rule = rule
        sizes = np.array([len(section) for section in sections], int)
        self.lengths = np.minimum(sizes, rule.passage_chars)
        self._passage_counts = sizes - self.lengths + 1
        self._longest = int(sizes.max(initial=rule.passage_chars))
        self._budgets = rule.edit_budget(self.lengths)
        self._bounds = self.lengths + 1 - rule.q * (self._budgets + 1)
        # A band spans two adjacent bins of diagonals, so every alignment fits entirely within some band.
        self._bin_width = int(self._budgets.max(initial=0)) + 1
        self._starts = start_offsets(sizes)
        self._chars = _code_points("".join(sections) + " " * self._longest)

        qgram_counts = sizes - rule.q + 1
        self._slot_bits = min(24, int(qgram_counts.sum()).bit_length() + 4)
        slots = self._slots(self._chars)[concat_ranges(self._starts, qgram_counts)]
        order = np.argsort(slots, kind="stable")
        self._section_of = np.repeat(
            np.arange(len(sections), dtype=np.int32), qgram_counts
        )[order]
        self._offset_of = concat_ranges(0, qgram_counts).astype(np.int32)[order]
        self._used_slots, self._sizes = np.unique(slots, return_counts=True)
        self._directory = None

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, section index, edits) for passages within their edit budget. May yield duplicates."""
        padding = np.full(self._longest + 4 * self._bin_width, _GAP, np.uint32)
        chars = np.concatenate(
            [
                padding,
                *(part for text in texts for part in (_code_points(text), padding)),
            ]
        )
        text_ends = np.cumsum([len(padding) + len(text) for text in texts])
        for sections, offsets, diagonals in self._promising_passages(chars):
            for block in blocks(len(sections), _BANDS_AT_ONCE):
                for section, diagonal, edits in self._align(
                    chars, sections[block], offsets[block], diagonals[block]
                ):
                    text_indices = np.searchsorted(text_ends, diagonal)
                    yield from set(
                        zip(text_indices.tolist(), section.tolist(), edits.tolist())
                    )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(chars) - self._rule.q + 1, np.uint32)
        for shift in range(self._rule.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._slot_bits)

    def _postings(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text positions that have postings, with the start offset and length of each posting list."""
        if self._directory is None:
            # The lookup table is sparse, so build it on the executor instead of serialising it with the task.
            sizes = np.zeros(2**self._slot_bits + 1, np.int32)
            sizes[self._used_slots + 1] = self._sizes
            self._directory = sizes[1:] > 0, np.cumsum(sizes, out=sizes)
        has_postings, offsets = self._directory
        positions = np.flatnonzero(has_postings.take(slots))
        slots = slots[positions]
        starts = offsets.take(slots)
        return positions, starts, offsets.take(slots + 1) - starts

    def _promising_bands(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sections and first diagonals of bands whose total hit count meets the q-gram threshold."""
        postings = self._postings(self._slots(chars))
        in_text = chars[postings[0]] != _GAP
        positions, starts, sizes = (values[in_text] for values in postings)
        num_bins = len(chars) // self._bin_width + 2
        lookahead = self._rule.passage_chars + self._bin_width
        for block in slice_by_weight(sizes, _HITS_AT_ONCE):
            # Look ahead by one passage to count every q-gram of a match that starts in this block.
            window = slice(
                block.start,
                np.searchsorted(positions, positions[block.stop - 1] + lookahead),
            )
            hits = concat_ranges(starts[window], sizes[window])
            diagonals = (
                np.repeat(positions[window], sizes[window]) - self._offset_of[hits]
            )
            bin_keys = (
                self._section_of[hits] * np.int64(num_bins)
                + diagonals // self._bin_width
            )
            bin_keys, counts = np.unique(bin_keys, return_counts=True)
            thresholds = self._bounds[bin_keys // num_bins]
            band_counts = counts + np.append(
                np.where(np.diff(bin_keys) == 1, counts[1:], 0), 0
            )
            bands = np.union1d(
                bin_keys[band_counts >= thresholds], bin_keys[counts >= thresholds] - 1
            )
            yield bands // num_bins, bands % num_bins * self._bin_width

    def _promising_passages(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan each candidate band and yield the section, offset and first diagonal of the passages to align."""
        # The lemma holds for any q, and shorter q-grams filter out more passages that share only a phrase.
        q = math.ceil(self._rule.q / 2)
        band_width = 2 * self._bin_width
        section_windows = sliding_window_view(self._chars, self._longest)
        text_windows = sliding_window_view(chars, self._longest + band_width - 1)
        for all_sections, all_diagonals in self._promising_bands(chars):
            for block in blocks(len(all_sections), _BANDS_AT_ONCE):
                sections = all_sections[block]
                diagonals = all_diagonals[block]
                shared = _cumulative_shared_qgrams(
                    section_windows[self._starts[sections]], text_windows[diagonals], q
                )
                bands = np.repeat(
                    np.arange(len(sections)), self._passage_counts[sections]
                )
                offsets = concat_ranges(0, self._passage_counts[sections])
                sections = sections[bands]
                qgram_counts = self.lengths[sections] - q + 1
                missing_counts = qgram_counts - (
                    shared[bands, offsets + qgram_counts] - shared[bands, offsets]
                )
                mask = missing_counts <= q * self._budgets[sections]
                yield sections[mask], offsets[mask], diagonals[bands[mask]] + offsets[
                    mask
                ]

    def _align(
        self,
        chars: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute banded edit distances for all candidates, row by row, until each is complete or over budget."""
        band_width = 2 * self._bin_width
        max_length = self._rule.passage_chars
        patterns = sliding_window_view(self._chars, max_length)[
            self._starts[sections] + offsets
        ].T.copy()
        windows = sliding_window_view(chars, max_length + band_width)[
            diagonals
        ].T.copy()
        budgets = self._budgets[sections]
        lengths = self.lengths[sections]
        costs = np.zeros(
            (band_width, len(sections)), np.min_scalar_type(max_length + 1)
        )
        for row in range(max_length):
            prev_costs = costs
            costs = prev_costs + (windows[row : row + band_width] != patterns[row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for left, current in pairwise(costs):
                np.minimum(current, left + 1, out=current)
            edits = costs.min(axis=0)
            within_budget = edits <= budgets
            if (is_match := within_budget & (lengths == row + 1)).any():
                yield sections[is_match], diagonals[is_match], edits[is_match]
            if not (within_budget & (lengths > row + 1)).any():
                return


def _split_items(
    rule: MatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in text_chunks(batch["text"]):
            sections = pa.array(
                [rule.sections(normalise_text(text)) for text in chunk],
                pa.list_(pa.string()),
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"][rows], "sections": sections}
            )


def _match_sections(sections: pa.Table, rule: MatchRule) -> Column:
    """Return an array column with the best match for each item in ``sections`` that occurs in ``text``."""
    index = PassageIndex(sections["section"].to_pylist(), rule)
    item_ids = sections["item_id"].to_pylist()

    @arrow_udf("array<struct<item_id: long, edits: int, length: int>>")
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        best_by_row = [{} for _ in range(len(texts))]
        for rows, chunk in text_chunks(texts, _CHUNK_BYTES):
            for text_idx, section, edits in index.matches(
                [normalise_text(text) for text in chunk]
            ):
                best, item, length = (
                    best_by_row[rows.start + text_idx],
                    item_ids[section],
                    int(index.lengths[section]),
                )
                best[item] = min((edits, length), best.get(item, (edits, length)))
        return pa.array(
            [[(item, *match) for item, match in best.items()] for best in best_by_row],
            pa.list_(_MATCH),
        )

    return benchmark_matches("text")


def _build_searches(
    benchmark: DataFrame, rule: MatchRule, index_passages: int
) -> Iterator[Column]:
    """Hash-partition the benchmark into shards of about ``index_passages`` sections and yield a search for each."""
    items = benchmark.select(col("item_id").cast("long"), "text")
    sections = items.mapInArrow(
        partial(_split_items, rule), "item_id long, sections array<string>"
    )
    sections = materialize(
        sections.select("item_id", explode("sections").alias("section")).distinct(),
        "sections",
    )
    num_shards = max(1, math.ceil(sections.count() / index_passages))
    for shard in range(num_shards):
        shard_sections = sections.where(
            pmod(xxhash64("item_id", "section"), lit(num_shards)) == shard
        )
        yield _match_sections(shard_sections.toArrow(), rule)


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _find_matches_by_digest(
    docs: DataFrame, searches: Iterable[Column]
) -> DataFrame | None:
    """Run the searches sequentially, materializing only their matches, grouped by text ``digest`` into ``more``."""
    hits = [
        materialize(
            docs.select(_digest("text"), explode(search).alias("leak")), "leaks"
        )
        for search in searches
    ]
    if not hits:
        return None
    by_digest = reduce(DataFrame.union, hits).groupBy("digest")
    return materialize(by_digest.agg(collect_set("leak").alias("more")), "leaks")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_passages: int = 20_000,
) -> DataFrame:
    """Return ``doc_id`` and ``matches``, the ``benchmark`` items found in the text, for each row of ``docs``.

    ``matches`` is sorted by ``item_id`` and holds the ``edits`` and ``length`` of each item's best-matching passage.
    It is empty for clean, empty and null texts. Every passage that satisfies ``rule`` is found, at any text length.

    Document texts are never shuffled or materialized. A benchmark with more than ``index_passages`` sections is
    searched in multiple passes to bound the size of the index sent to executors. Rows are evaluated independently,
    regardless of their ids. Duplicate items count once, and null or blank items never match. Other columns are
    ignored, and an empty ``docs`` returns an empty result.
    """
    searches = _build_searches(benchmark, rule, index_passages)
    results = docs.select("doc_id", _digest("text"), next(searches).alias("matches"))
    if (extra_matches := _find_matches_by_digest(docs, searches)) is not None:
        results = join_lookup_table(results, extra_matches, ["digest"]).selectExpr(
            "doc_id", "matches || coalesce(more, array()) AS matches"
        )
    ranked = results.select("doc_id", sort_array("matches").alias("ranked"))
    best_per_item = "filter(ranked, (match, i) -> i = 0 OR NOT match.item_id <=> get(ranked, i - 1).item_id)"
    return ranked.select("doc_id", expr(best_per_item).alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_passages: int = 20_000,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns.

    Texts are shuffled at most once, and only if later passes find too many matches for a broadcast join.
    """
    searches = _build_searches(benchmark, rule, index_passages)
    clean_docs = docs.where(size(next(searches)) == 0)
    if (extra_matches := _find_matches_by_digest(docs, searches)) is None:
        return clean_docs
    return clean_docs.join(
        extra_matches,
        _digest(clean_docs["text"]) == extra_matches["digest"],
        "left_anti",
    )
