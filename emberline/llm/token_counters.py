"""Count tokens with pretrained tokenizers loaded from caller-supplied vocabulary files."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, lit, struct

from emberline.llm.text import text_chunks, word_count

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Whitespace runs this long cause a stack overflow in that pattern, so the text is pre-split at the same boundaries.
_LONG_WHITE_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}+(?=.)")


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer ``version``, used to key its counts, and a function that builds the token count expression."""

    version: str
    count: Callable[[Column | str], Column]


WORDS = TokenCounter("words", word_count)


def _load_tiktoken(vocabulary: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        boundaries = [
            0,
            *(match.end() - 1 for match in _LONG_WHITE_SPACE.finditer(text)),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[start:stop]))
            for start, stop in pairwise(boundaries)
        )

    return count


def _load_tokenizer_json(vocabulary: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(vocabulary: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}


def load_counter(path: str | Path) -> TokenCounter:
    """Load a local ``.tiktoken``, tokenizers ``.json`` or SentencePiece ``.model`` file to ship to the executors.

    The version combines the file name with a content hash, so counts from a changed vocabulary are never added to
    the old totals. No special tokens are added, and special token strings in the input are encoded as plain text.
    """
    path = Path(path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
    loader = _LOADERS[path.suffix]
    vocabulary = path.read_bytes()

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = None
        for texts in batches:
            count_fn = count_fn or loader(vocabulary)
            counts = [
                count_fn(text.decode(errors="replace"))
                for _, chunk in text_chunks(texts)
                for text in chunk
            ]
            yield pa.array(counts, pa.int64())

    return TokenCounter(
        f"{path.stem}@{hashlib.sha256(vocabulary).hexdigest()[:8]}", token_count
    )


def count_tokens(docs: DataFrame, counters: Sequence[TokenCounter]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` for each row of ``docs`` and each counter.

    Texts are not truncated, and a null or empty text has 0 tokens. Other columns are ignored.
    """
    counts = [
        struct(lit(c.version).alias("tokenizer"), c.count("text").alias("tokens"))
        for c in counters
    ]
    return docs.select("doc_id", "source", "lang", inline(array(*counts)))
