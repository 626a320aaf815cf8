"""Tests for the helpers shared by the operators."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from emberline.llm.arrays import (
    HashIndex,
    slice_by_weight,
    spanning_links,
    rebatch_by_key,
)
from emberline.llm.expressions import running_totals
from emberline.llm.text import PUNCTUATION_TABLE, Tokens, text_chunks
from tests.llm.corpus import reference_connected_components, tokenize

hypothesis_settings = settings(deadline=None, database=None)
texts_strategy = st.lists(
    st.text("aAbé\U0001f600.\x00 \n\x1c", max_size=30), min_size=1, max_size=5
)


@hypothesis_settings
@given(texts_strategy)
def test_split_returns_words_and_end_token_for_each_text(texts):
    tokens = Tokens.split([text.encode() for text in texts])
    expected = [[*tokenize(text), ""] for text in texts]
    assert [word.decode() for word in tokens.spellings.to_pylist()] == list(
        itertools.chain(*expected)
    )
    assert tokens.per_text.tolist() == [len(words) for words in expected]


def test_subwords_have_at_most_five_characters_and_hash_differently_at_word_start():
    tokens = Tokens.split(["Ééééé ééééés, s!".encode()], PUNCTUATION_TABLE, 5)
    assert [subword.decode() for subword in tokens.spellings.to_pylist()] == [
        "Ééééé",
        "ééééé",
        "s",
        "s",
        "",
    ]
    assert len(set(tokens.hashes())) == 5


def test_hashes_depend_on_whole_word_and_ignore_context():
    long_prefix = b"w" * 40
    hashes = Tokens.split(
        [b"a " + long_prefix + b"x b", long_prefix + b"x a " + long_prefix + b"y"]
    ).hashes()
    assert (hashes[0], hashes[1], hashes[3]) == (hashes[5], hashes[4], hashes[7])
    assert hashes[1] != hashes[6]


def test_chunks_cover_all_texts_without_splitting_them():
    chunks = list(
        text_chunks(pa.array(["abc", None, "x" * 9, "de", "f"]), chunk_bytes=4)
    )
    assert chunks == [
        (slice(0, 2), [b"abc", b""]),
        (slice(2, 3), [b"x" * 9]),
        (slice(3, 5), [b"de", b"f"]),
    ]
    assert list(slice_by_weight(np.array([], int), 4)) == []


@hypothesis_settings
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_group_in_one_table(keys, batch_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key")
    ]
    assert list(itertools.chain(*keys_per_table)) == sorted(keys)
    assert all(
        before[-1] != after[0] for before, after in itertools.pairwise(keys_per_table)
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_exactly_the_indexed_keys(indexed_keys, extra_keys):
    query_keys = [*extra_keys, *indexed_keys[::2]]
    query_positions, index_positions = HashIndex(
        np.array(indexed_keys, np.uint64)
    ).find(np.array(query_keys, np.uint64))
    assert list(zip(query_positions, index_positions)) == [
        (i, indexed_keys.index(key))
        for i, key in enumerate(query_keys)
        if key in indexed_keys
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_spanning_links_map_each_node_to_its_component_minimum(edges):
    nodes, roots = spanning_links(*np.array(edges, int).reshape(-1, 2).T)
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_running_totals_carry_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 256, 257, 700)]
    totals = spark.createDataFrame(
        [(array,) for array in arrays], "n array<int>"
    ).select(running_totals(col("n")))
    assert [row[0] for row in totals.collect()] == [
        list(itertools.accumulate(array, initial=0)) for array in arrays
    ]
