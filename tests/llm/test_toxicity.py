"""Test the Kneser-Ney models and toxicity scoring. All insults are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from emberline.llm import kneser_ney
from emberline.llm.text import PUNCTUATION_TABLE, Tokens
from emberline.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def ordinary(rng: random.Random, num_clauses: int = 8) -> str:
    return " ".join(
        f"{generate_text(rng, 3)} go {generate_text(rng, 2)} away"
        for _ in range(num_clauses)
    )


def toxic(rng: random.Random, insult: str) -> str:
    return " ".join(
        f"{generate_text(rng, 1)} {insult} {ordinary(rng, 2)}" for _ in range(4)
    )


def make_labels(spark, label_rows):
    return spark.createDataFrame(list(label_rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    insults = ["grumblewit", "snarfed", "go away"]
    texts = [
        toxic(rng, rng.choice(insults)) if n % 5 == 0 else ordinary(rng)
        for n in range(400)
    ]
    return make_documents(spark, texts), make_labels(
        spark, ((n, int(n % 5 == 0)) for n in range(400))
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def scores(spark, model, texts) -> list[float]:
    rows_by_id = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


def test_detects_toxic_words_unseen_inflections_and_toxic_phrases_of_benign_words(
    spark, model
):
    rng = random.Random(2)
    assert (
        min(
            scores(
                spark,
                model,
                [
                    toxic(rng, insult)
                    for insult in ("Grumblewit!", "grumblers", "go away")
                ],
            )
        )
        >= THRESHOLD
    )
    assert (
        max(
            scores(
                spark,
                model,
                [ordinary(rng) for _ in range(50)] + ["wholly unknown words"],
            )
        )
        < THRESHOLD
    )


def test_score_depends_on_insult_density_not_document_length(spark, model):
    text = toxic(random.Random(3), "snarfed")
    original_score, repeated_score = scores(
        spark, model, [text, " ".join([text] * 5000)]
    )
    assert repeated_score == pytest.approx(original_score, abs=0.05)


@pytest.mark.parametrize("context", ["go", "grumb", "unheard"])
def test_probabilities_sum_to_one_for_each_model(model, context):
    vocab_hashes = model.models._pieces._sorted
    context_hash, *next_hashes = Tokens.split(
        [f"{context} away grumblewit".encode()], PUNCTUATION_TABLE, 5
    ).hashes()
    buckets = np.arange(kneser_ney.SHARED_BUCKETS, dtype=np.uint64)
    oov_hashes = np.setdiff1d(next_hashes, vocab_hashes)
    buckets[oov_hashes % len(buckets)] = oov_hashes
    outcomes = np.concatenate([vocab_hashes, buckets])
    assert len(vocab_hashes)
    assert np.exp(
        model.models.log_probabilities(np.full(len(outcomes), context_hash), outcomes)
    ).sum(axis=1) == pytest.approx(1)


def test_duplicate_toxic_documents_do_not_bias_benign_words(spark, training):
    docs, labels = training
    duplicate_docs = make_documents(
        spark,
        (
            {"doc_id": 1000 + n, "text": "a snarfed quixotic zeppelin"}
            for n in range(200)
        ),
    )
    model = train_toxicity(
        docs.union(duplicate_docs),
        labels.union(duplicate_docs.select("doc_id", lit(1))),
    )
    rng = random.Random(4)
    assert scores(spark, model, [f"{ordinary(rng)} quixotic zeppelin"])[0] < THRESHOLD


def test_training_ignores_partitioning_duplicates_invalid_labels_and_extra_columns(
    spark, training, model
):
    docs, labels = training
    invalid_labels = make_labels(
        spark, [(None, 1), (1, None), (2, 7), (9999, 1), (0, 0)]
    )
    retrained_model = train_toxicity(
        with_conflicting_columns(docs.union(docs).repartition(7)),
        labels.union(labels).union(invalid_labels),
    )
    texts = [*EDGE_CASE_TEXTS, "snarfed ke li"]
    assert scores(spark, retrained_model, texts) == scores(spark, model, texts)
    assert all(
        0 <= score < THRESHOLD for score in scores(spark, model, EDGE_CASE_TEXTS)
    )


def test_downsampling_preserves_class_prior(spark):
    docs = make_documents(spark, ["the same"] * 1000)
    labels = make_labels(spark, ((n, int(n < 100)) for n in range(1000)))
    assert scores(
        spark, train_toxicity(docs, labels, max_per_class=100), ["the same"]
    ) == [pytest.approx(0.1, abs=0.01)]


@pytest.mark.parametrize(
    ("marks", "kept"), [([], 4), ([(1, 0)], 4), ([(1, 1), (2, 1)], 0)]
)
def test_single_class_or_empty_labels_keep_or_drop_all_rows(spark, marks, kept):
    docs = make_edge_case_documents(spark, "some words")
    filtered_docs = drop_toxic(docs, train_toxicity(docs, make_labels(spark, marks)))
    assert (filtered_docs.columns, filtered_docs.count()) == (docs.columns, kept)
