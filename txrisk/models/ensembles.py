"""Fit MLlib tree ensembles and export their nodes in the frozen model format."""

import threading
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.frames import with_sql_columns
from txrisk.functions.sql import (
    literal,
    literal_array,
    to_aliased_columns,
    quote_identifier,
)
from txrisk.models.frozen import BOOSTED, FOREST
from txrisk.operators.encoding import Encoding
from txrisk.runtime import run_concurrently

MAX_CONCURRENT_FITS = 32
# A sparse vector needs an index search at every visited node, so score narrow inputs as dense.
MAX_DENSE_FEATURES = 128

_VECTOR_COLUMN = "_feature_vector"

# Used to emulate nextUp: adding this fraction of a double's magnitude (or the smallest positive
# double, for zero) gives the next representable value.
_UNIT_ROUNDOFF_UPPER_BOUND = 2.0**-53 + 2.0**-105
_SMALLEST_DOUBLE = 5e-324


@dataclass(frozen=True)
class EnsembleClassifier:
    """A fitted random forest or gradient-boosted tree classifier."""

    model: GBTClassificationModel | RandomForestClassificationModel

    @classmethod
    def load(cls, kind: str, path: str) -> "EnsembleClassifier":
        """Load a model of the given kind written by :meth:`save`."""
        model_class = (
            GBTClassificationModel
            if kind == BOOSTED
            else RandomForestClassificationModel
        )
        return cls(model_class.load(path))

    @property
    def kind(self) -> str:
        """The corresponding frozen model kind."""
        return BOOSTED if isinstance(self.model, GBTClassificationModel) else FOREST

    def score(self, df: DataFrame, encoding: Encoding, column: str) -> DataFrame:
        """Add the positive-class probability as ``column``."""
        probability = vector_to_array(F.col(self.model.getProbabilityCol()))[1]
        if len(encoding.features) <= MAX_DENSE_FEATURES:
            encoded_df = df.withColumn(
                _VECTOR_COLUMN, array_to_vector(F.expr(encoding.array()))
            )
        else:
            encoded_df = encoding.with_vector(df, _VECTOR_COLUMN)
        scored_df = self.model.setFeaturesCol(_VECTOR_COLUMN).transform(encoded_df)
        # explode() blocks predicate pushdown, so filtering on the score does not rerun the model.
        return scored_df.select(
            *map(quote_identifier, df.columns),
            F.explode(F.array(probability)).alias(column),
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the model to a new directory and return its nodes from MLlib's Parquet output."""
        self.model.save(path)
        nodes_df = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")

        if self.kind == BOOSTED:
            # MLlib's margin is half the log-odds; impurityStats[0] is the node's sample weight.
            cover = "impurityStats[0]"
            leaf_value = (
                f"2 * {literal_array(self.model.treeWeights)}[treeID] * prediction"
            )
        else:
            # For classification nodes, impurityStats holds the weighted counts of both classes.
            cover = "(impurityStats[0] + impurityStats[1])"
            leaf_value = f"impurityStats[1] / {cover}"
        # MLlib splits on <= and frozen models on <, so use the next representable double.
        threshold = "split.leftCategoriesOrThreshold[0]"
        step = f"abs({threshold}) * {literal(_UNIT_ROUNDOFF_UPPER_BOUND)}"
        next_up = f"{threshold} + greatest({step}, {literal(_SMALLEST_DOUBLE)})"
        return with_sql_columns(nodes_df, is_leaf="leftChild < 0").select(
            *to_aliased_columns(
                tree_no="bigint(treeID)",
                node_no="bigint(id)",
                feature_no="bigint(split.featureIndex)",
                split_value=f"IF(is_leaf, 0D, {next_up})",
                left_no="bigint(leftChild)",
                right_no="bigint(rightChild)",
                leaf_value=f"IF(is_leaf, {leaf_value}, 0D)",
                cover=cover,
                gain=f"IF(is_leaf, 0D, gain * {cover})",
            )
        )


def fit_ensembles(
    train_df: DataFrame, weight_col: str | None, estimators: Iterable[Estimator]
) -> list[EnsembleClassifier]:
    """Fit MLlib estimators concurrently on checkpointed ``features`` and ``true_label`` columns.

    Each fit runs a sequence of jobs with one task per partition. Concurrency targets twice the
    cluster's task slots, since each fit idles between jobs but also caches its own training data.
    """
    spark = train_df.sparkSession
    concurrency = (
        2 * spark.sparkContext.defaultParallelism // train_df.rdd.getNumPartitions()
    )
    semaphore = _get_fit_semaphore(min(max(concurrency, 2), MAX_CONCURRENT_FITS))

    def fit(estimator: Estimator) -> EnsembleClassifier:
        estimator.setParams(
            labelCol="true_label", **({"weightCol": weight_col} if weight_col else {})
        )
        with semaphore:
            return EnsembleClassifier(estimator.fit(train_df))

    return run_concurrently(
        spark, (partial(fit, estimator) for estimator in estimators)
    )


@cache
def _get_fit_semaphore(count: int) -> threading.BoundedSemaphore:
    """Return the semaphore shared by all folds and candidates with the same concurrency limit."""
    return threading.BoundedSemaphore(count)
