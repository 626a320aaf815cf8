"""Detect and redact credentials using only Spark SQL functions, without a shuffle.

Regex rules detect secrets in known formats. Other secrets are detected as high-entropy strings: a candidate is a
secret if the Shannon entropy of any sliding window reaches the threshold of a character class that matches the
enclosing run, regardless of that run's prefix or suffix. An allow-list suppresses entropy false positives; it
never overrides a rule.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from emberline.llm.expressions import let, running_totals


@dataclass(frozen=True)
class Rule:
    """Detects leftmost matches of the Java regex ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Detects runs of ``alphabet`` that match ``pattern`` and reach ``min_entropy`` bits per character."""

    pattern: str
    min_entropy: float
    alphabet: str = "."


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_chars=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Hex, single-case alphanumeric, and Base64; every matching class applies. Each threshold is just below the first
# percentile of the entropy of 20 random characters from its class. Words and plain numbers match no class.
CHARACTER_CLASSES = (
    CharacterClass("(?=.*[0-9])(?=.*[A-Fa-f]).+", 2.9, "[0-9A-Fa-f]"),
    CharacterClass("(?=.*[0-9])(?=.*[a-z]).+", 3.4, "[0-9a-z]"),
    CharacterClass("(?=.*[0-9])(?=.*[A-Z]).+", 3.4, "[0-9A-Z]"),
    CharacterClass("(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+", 3.64),
)
# UUIDs, Subresource Integrity hashes, documentation placeholders, and sequential letters or digits.
ALLOW_LIST = (
    r"(?i)(^|[=/])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)
ENTROPY = "entropy"
MASK = "[REDACTED]"

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# Character lookup is linear in the offset, so candidates are scanned in overlapping segments until one matches.
_SEGMENT_LENGTH = 256


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum entropy, in bits, of any ``window`` consecutive Base64 characters; null if there are fewer.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. The sum is updated
    incrementally: each step changes only the terms of the incoming and outgoing characters.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    term_deltas = array(
        *(lit(after - before) for before, after in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(
        acc: Column, position: Column, incoming: Column, outgoing: Column
    ) -> Column:
        counts = transform(
            acc.counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        removed = when(
            position > window, term_deltas[acc.counts[outgoing] - 1]
        ).otherwise(0.0)
        total = acc.total + when(
            incoming != outgoing, term_deltas[acc.counts[incoming]] - removed
        ).otherwise(0.0)
        return make_state(
            counts, total, when(position >= window, least(acc.least, total))
        )

    def symbol_at(position: Column) -> Column:
        character = substr(candidate, position, lit(1))
        return when(position > 0, F.position(character, lit(_ALPHABET))).otherwise(0)

    def step(acc: Column, position: Column) -> Column:
        symbols = array(symbol_at(position), symbol_at(position - window))
        return let(symbols, lambda pair: slide_window(acc, position, pair[0], pair[1]))

    initial_state = make_state(
        array_repeat(lit(0), len(_ALPHABET) + 1), lit(0.0), lit(None).cast("double")
    )
    min_window_total = aggregate(
        sequence(lit(1), length(candidate)), initial_state, step
    ).least
    return F.round(math.log2(window) - min_window_total / window, 9)


def _find_spans(
    text: Column, rank: int, kind: str, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """Return the spans of accepted matches, deriving offsets from the cumulative lengths of all matches and gaps."""

    def to_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return struct(
            start, lit(rank).alias("rank"), end.alias("end"), lit(kind).alias("kind")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        ends = F.slice(ends, 2, size(matches))
        return array_compact(
            zip_with(
                matches,
                ends,
                lambda match, end: when(accept(match), to_span(match, end)),
            )
        )

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        all_matches,
        lambda matches: when(size(matches) > 0, locate_matches(matches)).otherwise(
            array()
        ),
    )


@dataclass(frozen=True)
class Scanner:
    """The rules, character classes and allow-list of a scan. Candidates are runs of at least ``window`` characters."""

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20

    def spans(self, text: Column) -> Column:
        """Return an array of (``kind``, ``start``, ``end``), sorted by start offset and then by rule order.

        Offsets are zero-based code point positions, and ends are exclusive. Spans of different kinds may overlap.
        A high-entropy candidate is reported in full, with the kind ``entropy``. A null text has no spans.
        """

        def match_rule(rank: int, rule: Rule) -> Column:
            def meets_min_length(match: Column) -> Column:
                secret = (
                    regexp_extract(match, rule.pattern, rule.group)
                    if rule.group
                    else match
                )
                return length(secret) >= rule.min_chars

            return _find_spans(text, rank, rule.kind, rule.pattern, meets_min_length)

        candidate_pattern = f"[A-Za-z0-9+/_=-]{{{self.window},}}"
        entropy_spans = _find_spans(
            text, len(self.rules), ENTROPY, candidate_pattern, self._looks_random
        )
        ranked = sort_array(
            concat(
                *(match_rule(rank, rule) for rank, rule in enumerate(self.rules)),
                entropy_spans,
            )
        )
        fields = ("kind", "start", "end")
        return transform(
            ranked, lambda span: struct(*(span[name].alias(name) for name in fields))
        )

    def _looks_random(self, candidate: Column) -> Column:
        segment_pattern = (
            f"(?=(.{{1,{_SEGMENT_LENGTH + self.window - 1}}})).{{1,{_SEGMENT_LENGTH}}}"
        )

        def has_secret(charset: CharacterClass) -> Column:
            def has_high_entropy(run: Column) -> Column:
                segments = regexp_extract_all(run, lit(segment_pattern), 1)
                return exists(
                    segments,
                    lambda segment: peak_entropy(segment, self.window)
                    >= charset.min_entropy,
                )

            runs = regexp_extract_all(
                candidate, lit(f"{charset.alphabet}{{{self.window},}}"), 0
            )
            return exists(
                runs,
                lambda run: when(
                    run.rlike(f"^(?:{charset.pattern})$"), has_high_entropy(run)
                ),
            )

        exclusions = [
            when(candidate.rlike(pattern), False) for pattern in self.allow_list
        ]
        return coalesce(
            *exclusions,
            *(when(has_secret(charset), True) for charset in self.classes),
            lit(False),
        )


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of :meth:`Scanner.spans` for each row of ``docs`` (``doc_id``, ``text``).

    Each row's full text is scanned independently, so null or duplicate ids have no effect. Other columns are
    ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", scanner.spans(col("text")).alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans with a single ``mask``."""
    # With both arrays sorted, the range from the n-th end to the next start is unmasked, unless its length is negative.
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(spans["start"], array(length(text)))
    byte_order_mark = unhex(lit("0000FEFF"))

    def join_unmasked_segments(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substr(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return when(
                start <= end, decode(concat(byte_order_mark, segment), "UTF-32")
            )

        return array_join(zip_with(ends, starts, decode_segment), mask)

    # UTF-32 is fixed-width, so it can be sliced at an offset without scanning from the start.
    return let(encode(make_valid_utf8(text), "UTF-32"), join_unmasked_segments)


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), mask: str = MASK
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, preserving all rows, other columns and null texts."""
    text = col("text")
    redacted = let(
        scanner.spans(text),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    return docs.withColumn("text", coalesce(redacted, text))
