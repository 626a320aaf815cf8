"""Word tokenization helpers: Spark expressions and vectorized operations on Arrow batches."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate

from emberline.llm.arrays import (
    pair_hash,
    concat_ranges,
    slice_by_weight,
    start_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
# A task processes about this many bytes of text at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2**20


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for a null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def make_translation_table(separators: str) -> bytes:
    """Return a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of a batch, treating nulls as empty. A text is never split."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in slice_by_weight(pc.binary_length(encoded).to_numpy(), chunk_bytes):
        yield rows, encoded[rows].to_pylist()


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts, stored as spans of one buffer. Each text ends with an empty end-of-text token."""

    buffer: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def split(
        cls,
        texts: list[bytes],
        table: bytes = WHITESPACE_TABLE,
        piece_chars: int | None = None,
    ) -> "Tokens":
        """Tokenize with a :func:`make_translation_table` table into words, or subwords of ``piece_chars`` if set."""
        # Pad with trailing spaces so that :meth:`hashes` can read eight bytes from the start of any token.
        buffer = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(table), np.uint8
        )
        if piece_chars:
            starts, stops = _piece_spans(buffer, piece_chars)
        else:
            starts, stops = _word_spans(buffer)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        end_indices = np.searchsorted(starts, text_ends)
        lengths = np.insert(stops - starts, end_indices, 0)
        return cls(
            buffer,
            np.insert(starts, end_indices, text_ends),
            lengths,
            np.diff(end_indices, prepend=0) + 1,
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, as an Arrow binary array."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.buffer.tobytes().translate(None, b" ")),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.lengths), buffers
        ).cast(pa.binary())

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the selected tokens. Word-initial and continuation subwords hash differently."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        return _span_hashes(
            self.buffer,
            starts,
            lengths,
            (self.buffer[starts - 1] != SPACE) & (lengths > 0),
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[start_offsets(self.per_text)] = fill_value
        return shifted

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.add.reduceat(values, start_offsets(self.per_text), axis=-1)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash whole words, consistently with :meth:`Tokens.hashes`."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )[0].as_py()
    buffer = np.frombuffer(joined + b" " * 8, np.uint8)
    return _span_hashes(
        buffer, start_offsets(lengths), lengths, np.zeros(len(words), bool)
    )


def _span_hashes(
    buffer: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_continuation: np.ndarray,
) -> np.ndarray:
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    block_counts = np.maximum(1, (lengths + 7) // 8)
    offsets = 8 * concat_ranges(0, block_counts)
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + offsets]
    blocks &= masks[np.minimum(np.repeat(lengths, block_counts) - offsets, 8)]
    prefix_sums = np.cumsum(
        pair_hash(blocks, offsets + np.repeat(is_continuation, block_counts))
    )
    return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))


def _word_spans(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(symbols != SPACE)) + 1
    return boundaries[::2], boundaries[1::2]


def _piece_spans(buffer: np.ndarray, piece_chars: int) -> tuple[np.ndarray, np.ndarray]:
    char_offsets = np.flatnonzero(buffer & 0xC0 != 0x80)
    starts, stops = _word_spans(buffer[char_offsets])
    piece_counts = (stops - starts + piece_chars - 1) // piece_chars
    starts = np.repeat(starts, piece_counts) + piece_chars * concat_ranges(
        0, piece_counts
    )
    return (
        char_offsets[starts],
        char_offsets[np.minimum(starts + piece_chars, np.repeat(stops, piece_counts))],
    )
