"""Test that token totals maintained incrementally from signed deltas match a full recount."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, length
from tokenizers import Tokenizer

from emberline.llm.token_counters import WORDS, TokenCounter, count_tokens, load_counter
from emberline.llm.token_rollup import TokenRollup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)

CHAR_COUNTER = TokenCounter("chars", lambda text: length(text).cast("long"))
REFERENCE_COUNTERS = {
    "words": lambda text: len(tokenize(text)),
    "chars": lambda text: len(text or ""),
}


def collect_totals(rollup: TokenRollup, as_of: int | None = None) -> dict:
    return {row[:3]: row[3:] for row in rollup.totals(as_of).collect()}


def test_random_upserts_deletes_and_replays_match_full_recount(spark, tmp_path):
    rng, corpus, expected_by_batch = random.Random(1), {}, {}
    for batch_id in (1, 2, 5, 10):
        upserts = {
            doc_id: {
                "doc_id": doc_id,
                "text": rng.choice([*EDGE_CASE_TEXTS, generate_text(rng, 9)]),
                "source": rng.choice(["a", "b", None]),
                "lang": rng.choice(["en", None]),
            }
            for doc_id in rng.sample([None, *range(40)], 20)
        }
        deleted_ids = rng.sample([None, *range(50)], 10)
        corpus = {
            doc_id: doc for doc_id, doc in corpus.items() if doc_id not in deleted_ids
        } | upserts
        counts_df = count_tokens(
            make_documents(spark, upserts.values()), [WORDS, CHAR_COUNTER]
        )
        deletes_df = spark.createDataFrame(
            [(doc_id,) for doc_id in deleted_ids * 2], "doc_id long"
        )
        assert [
            TokenRollup(spark, str(tmp_path)).apply(batch_id, counts_df, deletes_df)
            for _ in range(2)
        ] == [True, False]

        doc_counts, token_counts = Counter(), Counter()
        for doc in corpus.values():
            for version, count_fn in REFERENCE_COUNTERS.items():
                doc_counts[doc["source"], doc["lang"], version] += 1
                token_counts[doc["source"], doc["lang"], version] += count_fn(
                    doc["text"]
                )
        expected_by_batch[batch_id] = {
            group: (doc_counts[group], token_counts[group]) for group in doc_counts
        }
    assert {
        batch_id: collect_totals(TokenRollup(spark, str(tmp_path)), batch_id)
        for batch_id in expected_by_batch
    } == expected_by_batch


def test_new_tokenizer_preserves_existing_totals_and_empty_groups_are_dropped(
    spark, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    docs = make_edge_case_documents(spark, "two words")
    assert collect_totals(rollup) == {}
    rollup.apply(1, count_tokens(docs, [WORDS]))
    rollup.apply(2, count_tokens(docs, [CHAR_COUNTER]))
    rollup.apply(3)
    assert collect_totals(rollup) == {
        (None, None, "words"): (4, 8),
        (None, None, "chars"): (4, 36),
    }
    rollup.apply(4, deleted=docs)
    assert collect_totals(rollup) == {}
    with pytest.raises(ValueError, match="comes after"):
        rollup.apply(0)


def test_failed_batch_leaves_no_partial_output_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    docs = make_documents(spark, ["one two", "three"])
    rollup.apply(1, count_tokens(docs, [WORDS]))
    failing_df = (
        spark.range(1)
        .where(assert_true(col("id") < 0, "executor lost").isNull())
        .toDF("doc_id")
    )
    with pytest.raises(PySparkException, match="executor lost"):
        rollup.apply(2, count_tokens(docs, [CHAR_COUNTER]), failing_df)
    assert [path.name for path in tmp_path.iterdir()] == ["batch-1"]
    assert rollup.apply(2, deleted=docs.where("doc_id = 0"))
    assert collect_totals(rollup) == {(None, None, "words"): (1, 1)}


def test_token_counts_match_reference_library_for_each_vocabulary_format(spark):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> <s> 12345  times\n\n",
        generate_text(random.Random(2), 20_000),
        " " * 1_200_000 + "x",
    ]
    file_names = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    counters = [load_counter(tokenizer_dir / name) for name in file_names]
    actual = {
        (row.tokenizer, row.doc_id): row.tokens
        for row in count_tokens(make_documents(spark, texts), counters).collect()
    }

    byte_tokenizer = Tokenizer.from_file(str(tokenizer_dir / file_names[1]))
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / file_names[2])
    )
    for doc_id, text in enumerate(texts):
        expected = [
            len(byte_tokenizer.encode(text or "", add_special_tokens=False))
        ] * 2 + [len(sp_tokenizer.encode(text or ""))]
        assert [actual[counter.version, doc_id] for counter in counters] == expected
