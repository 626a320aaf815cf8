"""Regression trees over binned features, trained with Spark ML.

Features are bucketized into fixed bins, and examples are aggregated per bin combination in one pass.
Fitting on these weighted aggregates gives the same tree as fitting on the examples. Fitting cost does not
grow with the example count, and since nothing is sampled, the result does not depend on partitioning.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from emberline.sources.folders import cached

# Missing features are filled with this value, which has its own bin.
_MISSING_SENTINEL = sys.float_info.max
_PADDING_WEIGHT = 2.0**-30


def fit_tree(
    examples: DataFrame,
    bin_edges: Mapping[str, Sequence[float]],
    min_leaf: int,
    max_depth: int = 6,
) -> PipelineModel:
    """Fit a regression tree to an integer-valued ``label``, using the double columns in ``bin_edges`` as binned features."""
    bin_cols = [f"{name}_band" for name in bin_edges]
    splits = [
        [-math.inf, *map(float, edges), _MISSING_SENTINEL, math.inf]
        for edges in bin_edges.values()
    ]
    bucketizer = Bucketizer(
        inputCols=list(bin_edges), outputCols=bin_cols, splitsArray=splits
    )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="features")
    bin_stats = (
        bucketizer.transform(examples.fillna(_MISSING_SENTINEL, list(bin_edges)))
        .groupBy(*bin_cols)
        .agg(avg("label").alias("label"), count("*").cast("double").alias("weight"))
    )
    # Spark needs at least as many rows as bins. Padding has negligible weight, and makes a tree without examples predict 0.
    padding = examples.sparkSession.range(0, max(map(len, splits)), 1, 1).select(
        *(lit(0.0) for _ in (*bin_cols, "label")), lit(_PADDING_WEIGHT)
    )
    # The product of the bin counts bounds the row count. Sorting makes Spark's sums deterministic.
    with cached(
        assembler.transform(
            bin_stats.union(padding)
            .repartition(1)
            .sortWithinPartitions(*bin_stats.columns)
        )
    ) as train_df:
        (total_weight,) = train_df.agg(F.sum("weight")).first()
        min_leaf_fraction = min((min_leaf - 0.5) / total_weight, 0.49)
        tree = DecisionTreeRegressor(
            maxDepth=max_depth,
            weightCol="weight",
            minWeightFractionPerNode=min_leaf_fraction,
            seed=0,
        )
        return PipelineModel([bucketizer, assembler, tree.fit(train_df)])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column using a model from :func:`fit_tree`."""
    return model.transform(df.fillna(_MISSING_SENTINEL, model.stages[0].getInputCols()))
