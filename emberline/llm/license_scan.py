"""Detect licence names and notices with a positional index of rare words, using only Spark SQL functions.

Each file is reduced to the positions of the words that occur in licence templates. The words with the highest IDF in
the corpus are joined to the template postings. A location is a candidate when the postings of one template imply the
same start position. It matches if all key phrases match exactly and enough words are near their expected positions.

A template's rare words come from its first key phrase, which every match must contain. IDF therefore affects only
the number of candidates, never the results.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from emberline.llm.expressions import let, literal_table
from emberline.llm.license_templates import TEMPLATES, Template
from emberline.llm.text import lower_ascii
from emberline.sources.folders import materialize

# Applied to lowercased text: matches runs of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RARE_WORDS = 2


@dataclass(frozen=True)
class _Wording:
    words: list[str]
    key_phrases: list[list[int]]

    @classmethod
    def of(cls, template: Template) -> "_Wording":
        words, key_phrases = [], []
        for index, segment in enumerate(re.split("[{}]", template.text)):
            segment_words = re.findall(WORD, segment.encode().lower().decode())
            if index % 2 and segment_words:
                key_phrases.append(
                    list(range(len(words), len(words) + len(segment_words)))
                )
            words += segment_words
        if not key_phrases:
            raise ValueError(
                f"a template of {template.label} has no key phrase in braces"
            )
        return cls(words, key_phrases)

    def rare_offsets(self, doc_freqs: Mapping[str, int]) -> list[int]:
        """Return the offsets of the words in the first key phrase with the highest IDF (lowest document frequency)."""
        return sorted(
            self.key_phrases[0], key=lambda offset: doc_freqs.get(self.words[offset], 0)
        )[:_RARE_WORDS]


def _index_files(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Materialize each row's word count and licence word positions, so the text is read only once."""

    def to_hit(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary),
            struct(word.alias("word"), position.alias("position")),
        )

    def build_index(words: Column) -> Column:
        hits = array_compact(transform(words, to_hit))
        return struct(size(words).cast("long").alias("n_words"), hits.alias("hits"))

    words = regexp_extract_all(lower_ascii(coalesce("text", lit(""))), lit(WORD), 0)
    files = docs.select("doc_id", inline(array(let(words, build_index))))
    return materialize(
        files.withColumn("file", monotonically_increasing_id()), "licence-words"
    )


def _match_template_words(
    candidates: DataFrame, postings: DataFrame, hits: DataFrame, max_shift: int
) -> DataFrame:
    """For each candidate, collect the offset and shift of the template words found within ``max_shift`` positions."""

    def to_block(position: Column) -> Column:
        return floor(position / (4 * max_shift + 1))

    expected_pos = col("start") + col("offset")
    nearby_blocks = explode(
        sequence(to_block(expected_pos - max_shift), to_block(expected_pos + max_shift))
    )
    expected_words = candidates.join(postings, "template").withColumn(
        "block", nearby_blocks
    )
    shift = (col("position") - expected_pos).alias("shift")
    matched = expected_words.join(
        hits.withColumn("block", to_block(col("position"))), ["file", "word", "block"]
    )
    matched = matched.where(F.abs(shift) <= max_shift)
    return matched.groupBy("file", "template", "start").agg(
        collect_set(struct("offset", shift)).alias("found")
    )


def _key_phrases_intact() -> Column:
    """Check that every key phrase matches contiguously at some shift, and that the first matches at shift 0."""

    def matches_at(phrase: Column, shift: Column) -> Column:
        expected = transform(
            phrase, lambda offset: struct(offset.alias("offset"), shift.alias("shift"))
        )
        return forall(expected, lambda word: array_contains("found", word))

    shifts = array_distinct("found.shift")
    all_match = forall(
        "key_phrases",
        lambda phrase: exists(shifts, lambda shift: matches_at(phrase, shift)),
    )
    return matches_at(col("key_phrases")[0], lit(0)) & all_match


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_shift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each row of ``docs`` (``doc_id``, ``text``).

    ``matches`` lists every template match in order of position. Each has ``word`` (the zero-based position of its
    first key phrase), ``label``, ``kind`` and ``coverage``. Coverage is the fraction of template words found within
    ``max_shift`` words of their expected positions, and must be at least ``min_coverage``. Matching ignores ASCII
    case and punctuation.

    A null or empty text has no words and no matches. Rows with null or duplicate ids are scanned independently,
    other columns are ignored, and empty input gives an empty result. Only tables bounded by the size of the
    templates are collected or broadcast.
    """
    spark = docs.sparkSession
    wordings = [_Wording.of(template) for template in templates]
    files = _index_files(
        docs, sorted({word for wording in wordings for word in wording.words})
    )
    distinct_words = files.select(explode(array_distinct("hits.word")).alias("word"))
    doc_freqs = dict(distinct_words.groupBy("word").count().collect())

    posting_rows = []
    template_rows = []
    rarest = set()
    for index, (template, wording) in enumerate(zip(templates, wordings)):
        rare = wording.rare_offsets(doc_freqs)
        rarest.add(wording.words[rare[0]])
        posting_rows += [
            {
                "template": index,
                "word": word,
                "offset": offset,
                "rare_words": len(rare) if offset in rare else None,
            }
            for offset, word in enumerate(wording.words)
        ]
        metadata = {"length": len(wording.words), "key_phrases": wording.key_phrases}
        template_rows.append(
            {
                "template": index,
                "label": template.label,
                "kind": template.kind,
                **metadata,
            }
        )
    postings = broadcast(
        literal_table(
            spark, posting_rows, "template int, word string, offset int, rare_words int"
        )
    )
    template_schema = "template int, label string, kind string, length int, key_phrases array<array<int>>"

    hits = files.where(
        exists("hits.word", lambda word: word.isin(sorted(rarest)))
    ).select("file", inline("hits"))
    rare_hits = hits.join(postings.where("rare_words IS NOT NULL"), "word")
    candidates = rare_hits.groupBy(
        "file", "template", "rare_words", expr("position - offset AS start")
    ).count()
    candidates = candidates.where("count = rare_words").select(
        "file", "template", "start"
    )
    verified = (
        _match_template_words(candidates, postings, hits, max_shift)
        .join(
            broadcast(literal_table(spark, template_rows, template_schema)), "template"
        )
        .withColumn("coverage", size(array_distinct("found.offset")) / col("length"))
        .where((col("coverage") >= min_coverage) & _key_phrases_intact())
    )
    match = struct(
        expr("bigint(start + key_phrases[0][0]) AS word"), "label", "kind", "coverage"
    )
    matches = verified.groupBy("file").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    scanned = files.join(matches, "file", "left")
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )
