"""Tests that the language model is a valid probability distribution, learns from context and has exact counts."""

import math
import pickle
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import vocabulary
from emberline.llm.arrays import RowAccumulator, pair_hash, splitmix64
from emberline.llm.lm_scoring import score_texts, train_language_model
from emberline.llm.maxent import (
    MaxEnt,
    MaxEntSettings,
    extract_examples,
    hash_histories,
)
from emberline.llm.text import Tokens, word_hashes
from emberline.llm.vocabulary import build_vocabulary, lookup_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)

SMALL_MODEL_SETTINGS = MaxEntSettings(width=8, hash_bits=10, updates=4)


def generate_sentence(rng: random.Random) -> str:
    """Generate a sentence whose first word determines the third, regardless of the random word between them."""
    first, third = rng.choice([("either", "or"), ("neither", "nor"), ("both", "and")])
    return f"{first} {generate_text(rng, 1)} {third} full stop"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_sentence(rng) for _ in range(10)) for _ in range(300)),
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(
        make_documents(spark, texts), SMALL_MODEL_SETTINGS, frequent_words=100
    )


@pytest.fixture(scope="module")
def words(model) -> pa.Array:
    return model.vocabulary.table.toArrow().sort_by("rank")["word"].combine_chunks()


def collect_scores(spark, model, texts) -> list:
    rows_by_id = collect_by_id(score_texts(make_documents(spark, texts), model))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_counts_and_base_scores_match_reference(spark, texts, model):
    counts = Counter(token for text in texts for token in [*tokenize(text), None])
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    eval_texts = [*texts[:20], generate_text(random.Random(2), 200_000), "never seen"]
    for text, row in zip(eval_texts, collect_scores(spark, model, eval_texts)):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.base_score) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-11),
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("history", ["", "either ba", "never seen"])
def test_vocabulary_and_unknown_word_probabilities_sum_to_one(model, words, history):
    tokens = Tokens.split(
        [history.encode() + b" " + word for word in [*words.to_pylist(), b"other"]]
    )
    log_probs = model.maxent.log10_probabilities(
        hash_histories(tokens), lookup_ranks(words, tokens)
    )
    next_token_indices = (
        np.cumsum(tokens.per_text) - tokens.per_text + len(history.split())
    )
    assert (10 ** log_probs[next_token_indices]).sum() == pytest.approx(1, abs=1e-5)


def test_word_order_and_skip_gram_context_improve_held_out_scores(spark, model):
    well_formed, shuffled, mismatched = collect_scores(
        spark,
        model,
        ["both qq and full stop", "stop and qq full both", "both qq nor full stop"],
    )
    assert well_formed.score > well_formed.base_score + 1
    assert shuffled.score < shuffled.base_score == pytest.approx(well_formed.base_score)
    assert mismatched.score < well_formed.score - 0.3


def test_learns_rare_word_phrases_from_whole_words(spark):
    # Synthetic vocabulary: the phrase words are the rarest, are equally frequent and share a suffix.
    common = [" ".join(f"common{i}" for i in range(1200))] * 41
    phrases = [
        f"first{i}ing second{i}ing" + " " * copy_idx
        for i in range(10)
        for copy_idx in range(40)
    ]
    model = train_language_model(
        make_documents(spark, common + phrases), frequent_words=100
    )
    eval_texts = [
        f"first{i}ing second{(i + shift) % 10}ing"
        for shift in (0, 1)
        for i in range(10)
    ]
    scores = [row.score for row in collect_scores(spark, model, eval_texts)]
    assert all(
        matched > mismatched + 0.5
        for matched, mismatched in zip(scores[:10], scores[10:])
    )


def test_ranks_are_contiguous_across_partitions(spark, texts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = build_vocabulary(make_documents(spark, texts), 10).table.collect()
    assert [
        row.rank for row in sorted(rows, key=lambda row: (-row["count"], row.word))
    ] == [*range(len(rows))]


def test_observed_minus_expected_counts_equal_log_likelihood_gradient(model, words):
    maxent = model.maxent
    text = "either ba or full stop qq both"
    tokens = Tokens.split([text.encode()])
    examples = hash_histories(tokens), lookup_ranks(words, tokens)

    def log_likelihood(weight_idx: int, delta: float) -> float:
        factors = maxent.factors.copy()
        factors.flat[weight_idx] *= math.exp(delta)
        return replace(maxent, factors=factors).log10_probabilities(
            *examples
        ).sum() * math.log(10)

    for block in maxent.feature_counts([examples]):
        observed, expected = np.frombuffer(
            block["counts"][0].as_py(), np.float32
        ).reshape(2, -1)
        for offset in (observed.argmax(), (expected - observed).argmax()):
            weight_idx = block["start"][0].as_py() + offset
            numerical_gradient = (
                log_likelihood(weight_idx, 0.01) - log_likelihood(weight_idx, -0.01)
            ) / 0.02
            assert observed[offset] - expected[offset] == pytest.approx(
                numerical_gradient, abs=1e-3
            )


def test_scores_are_independent_of_partitioning_and_frequent_word_limit(
    spark, texts, model
):
    other_model = train_language_model(
        make_documents(spark, texts).repartition(3), SMALL_MODEL_SETTINGS
    )
    assert [
        row.score for row in collect_scores(spark, other_model, texts[:30])
    ] == pytest.approx(
        [row.score for row in collect_scores(spark, model, texts[:30])], rel=1e-5
    )


def test_weights_are_broadcast_once_per_update_and_once_for_scoring(spark, monkeypatch):
    sizes = []
    broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    model = train_language_model(
        make_documents(spark, ["full stop"]), MaxEntSettings(updates=1)
    )
    collect_scores(spark, model, ["full stop"])
    assert sum(sizes) == pytest.approx(2 * model.maxent.factors.nbytes, rel=0.01)


def test_model_with_zero_updates_equals_unigram_model(spark, texts):
    unigram_model = train_language_model(
        make_documents(spark, texts),
        MaxEntSettings(width=4, updates=0),
        frequent_words=30,
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-6)
        for row in collect_scores(spark, unigram_model, texts[:30])
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_training_set(
    spark, model
):
    docs = make_edge_case_documents(spark, "both baketi and")
    (expected,) = collect_scores(spark, model, ["both baketi and"])
    assert [row[1:] for row in score_texts(docs, model).collect()] == [expected[1:]] * 4
    untrained = train_language_model(docs.limit(0), SMALL_MODEL_SETTINGS)
    assert [row[1:] for row in score_texts(docs, untrained).collect()] == [
        (4, 0, 0.0, 0.0)
    ] * 4


@pytest.mark.parametrize("width", [2, 5, 32])
def test_columnwise_gradient_accumulation_exactly_matches_reference_sums(width):
    rng = np.random.default_rng(3)
    accumulator = RowAccumulator(12, width, 3, capacity=50)
    expected = np.zeros((12, width))
    for count in (50, 1, 0, 30, 30, 7):
        targets = rng.integers(4, size=(3, count)) + [[0], [4], [8]]
        values = rng.random((count, width), np.float32)
        accumulator.add(targets, values)
        for rows in targets:
            np.add.at(expected, rows, values.astype(float))
    assert np.array_equal(accumulator.totals(), expected)


def reference_log10_probability(maxent: MaxEnt, history: int, rank: int) -> float:
    """Compute one word's log10 probability by traversing the class hierarchy with a full softmax at each level."""
    *_, table_rows, width = maxent.factors.shape
    features = splitmix64(np.array([history, history >> 32, history & 0xFFFFFFFF]))
    edges = maxent.class_edges
    node_type = 0
    log_prob = 0.0
    while True:
        rows = (features + pair_hash(edges[:1], edges[-1:])) % np.uint64(table_rows)
        priors = np.diff(np.interp(edges, maxent.run_edges, maxent.mass_before))
        scores = priors * maxent.factors[node_type, range(3), rows].prod(axis=0)
        outcome = np.searchsorted(edges, rank, side="right") - 1
        log_prob += math.log10(scores[outcome] / scores.sum())
        if (size := edges[outcome + 1] - edges[outcome]) == 1:
            return log_prob
        step = math.ceil(size / width)
        edges = edges[outcome] + np.minimum(step * np.arange(width + 1), size)
        node_type = 2 if step == 1 else 1


@pytest.mark.parametrize("width", [2, 5, 32])
def test_batched_hierarchical_softmax_matches_per_word_reference(width):
    rng = np.random.default_rng(4)
    settings = MaxEntSettings(width=width, hash_bits=6)
    maxent = MaxEnt.from_counts(
        np.array([900, 70, 9, 2, 1]), np.array([2, 30, 400, 5000, 1]), settings
    )
    maxent = replace(
        maxent, factors=rng.lognormal(size=maxent.factors.shape).astype(np.float32)
    )
    ranks = np.append((5433 ** rng.random(300)).astype(np.int64) - 1, 5432)
    histories = rng.integers(-(2**63), 2**63, len(ranks))
    expected = [
        reference_log10_probability(maxent, *example)
        for example in zip(histories, ranks)
    ]
    assert maxent.log10_probabilities(histories, ranks) == pytest.approx(
        expected, abs=1e-5
    )


def test_softmax_over_two_words_computes_only_two_scores():
    maxent = MaxEnt.from_counts(
        np.array([5]), np.array([64]), MaxEntSettings(hash_bits=4)
    )
    batches = maxent._softmaxes(np.zeros(64, np.int64), np.arange(64))
    assert sum(
        scores.size for batch in batches for _, scores, _ in batch.scores()
    ) == 64 * (32 + 2)


def test_histories_are_independent_of_which_word_hashes_are_precomputed(texts, words):
    tokens = Tokens.split([(text or "").encode() for text in texts])
    assert np.array_equal(word_hashes(tokens.spellings[3:]), tokens.hashes()[3:])
    for vocab_size in (0, 5, len(words)):
        (chunk,) = extract_examples(
            [pa.record_batch({"text": texts})], words[:vocab_size]
        )
        assert np.array_equal(chunk.histories, hash_histories(tokens))


def test_rare_tokens_are_shuffled_in_batches(spark, texts, monkeypatch):
    shuffle_row_counts = []
    look_up = vocabulary.Vocabulary.look_up

    def spy_look_up(self, batches, *args):
        shuffle_row_counts.append(batches.count())
        return look_up(self, batches, *args)

    monkeypatch.setattr(vocabulary.Vocabulary, "look_up", spy_look_up)
    docs = make_documents(spark, texts).coalesce(2)
    model = train_language_model(
        docs, replace(SMALL_MODEL_SETTINGS, updates=1), frequent_words=0
    )
    assert (
        sum(row.n_known for row in score_texts(docs, model).collect()) == model.tokens
    )
    assert len(shuffle_row_counts) == 2
    assert max(shuffle_row_counts) < model.tokens / 100


def test_word_skewed_only_in_scored_texts_is_split_across_groups(
    spark, model, words, monkeypatch
):
    docs = make_documents(
        spark, [f"{words[-1].as_py().decode()} unseen " * 50] * 32
    ).repartition(16)
    expected = collect_by_id(score_texts(docs, model))
    monkeypatch.setattr(vocabulary, "_TOKENS_PER_GROUP", 200)
    group_sizes = []
    look_up = vocabulary.Vocabulary.look_up

    def spy_look_up(self, batches, loads, *args):
        groups = look_up(
            self,
            batches,
            loads,
            lambda tokens: pa.table({"size": [len(tokens)]}),
            "size long",
        )
        group_sizes.extend(row.size for row in groups.collect())
        return look_up(self, batches, loads, *args)

    monkeypatch.setattr(vocabulary.Vocabulary, "look_up", spy_look_up)
    actual = collect_by_id(score_texts(docs, model))
    assert all(
        tuple(actual[doc_id]) == pytest.approx(tuple(row), rel=1e-12)
        for doc_id, row in expected.items()
    )
    assert sum(group_sizes) == 3200
    assert max(group_sizes) < 1600
