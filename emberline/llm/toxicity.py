"""Toxicity scoring based on the log-likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from emberline.llm.arrays import column
from emberline.llm.kneser_ney import ClassModels, fit_class_models
from emberline.sources.folders import materialize, scratch_scope

THRESHOLD = 0.3
# Margins are in nats per subword. This L2 penalty on the slope prevents fitting to rounding noise.
_RIDGE = 1e-5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their margin to a probability."""

    models: ClassModels
    intercept: float = 0.0
    slope: float = 1.0

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and both per-subword log-likelihoods. Null is treated as empty."""

        @arrow_udf(
            "score double, ordinary_log_likelihood double, toxic_log_likelihood double"
        )
        def toxicity(texts: pa.Array) -> pa.Array:
            ordinary, toxic = self.models.mean_log_likelihoods(texts)
            scores = _sigmoid(self.intercept + self.slope * (toxic - ordinary))
            names = ["score", "ordinary_log_likelihood", "toxic_log_likelihood"]
            return pa.StructArray.from_arrays([scores, ordinary, toxic], names)

        return toxicity(text)


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope with the damped Newton method, using smoothed targets."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.stack([np.ones_like(margins), margins], axis=1)
    ridge = np.array([1e-9, _RIDGE])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ params**2 / 2
        )

    params = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ params)
        hessian = (features.T * weights * scores * (1 - scores)) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (scores - targets)) + ridge * params
        )
        if np.abs(step).max() < 1e-6:
            break
        params = min((params - step / 2**halvings for halvings in range(10)), key=loss)
    return float(params[0]), float(params[1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_per_class`` documents per class are sampled by id hash; scores are still calibrated to the class
    balance of all labelled documents. Null ids and other label values are ignored. An id with conflicting labels
    is treated as toxic, and for duplicate ids the smallest text is used. If there are no toxic examples, every
    score is 0.
    """
    labelled = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    labelled = labelled.groupBy("doc_id").agg((F.max("toxic") == 1).alias("label"))
    with scratch_scope():
        labelled = materialize(
            labelled.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        class_counts = np.array(
            labelled.selectExpr("count_if(NOT label)", "count_if(label)").first()
        )
        ordinary, toxic = (
            labelled.where(cond).orderBy(xxhash64("doc_id")).limit(max_per_class)
            for cond in ("NOT label", "label")
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(ordinary.union(toxic)), "doc_id"
        )
        examples = materialize(
            examples.groupBy("doc_id", "label").agg(F.min("text").alias("text")),
            "examples",
        )
        models = fit_class_models(examples)
        if not class_counts[1]:
            return ToxicityModel(models, -np.inf, 0.0)
        scored = examples.select(
            "doc_id", "label", ToxicityModel(models).assess("text").alias("of")
        )
        margin = (
            col("of.toxic_log_likelihood") - col("of.ordinary_log_likelihood")
        ).alias("margin")
        calibration_data = (
            scored.select("doc_id", "label", margin).toArrow().sort_by("doc_id")
        )
    is_toxic = column(calibration_data, "label")
    weights = np.maximum(class_counts / max_per_class, 1)[is_toxic.astype(int)]
    return ToxicityModel(
        models,
        *_calibrate(
            column(calibration_data, "margin"), is_toxic, weights / weights.mean()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`ToxicityModel.assess` for each row, without a shuffle.

    Scores depend only on the full text, so rows with null or duplicate ids are scored normally. Other columns are
    ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", model.assess("text").alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(model.assess("text")["score"] < threshold)
