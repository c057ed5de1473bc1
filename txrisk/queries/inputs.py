"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import SPLITS
from txrisk.functions.sql import literal
from txrisk.models.frozen import FrozenModel, ModelTables
from txrisk.operators.features import engineer_features
from txrisk.operators.splits import split_rows
from txrisk.runtime import materialize
from txrisk.sources.tables import read_table

DEPLOYED_MODEL = "boosted_v3"
LINEAR_MODEL = "linear_v1"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw transactions table."""
    return read_table(spark, data_dir, "raw_transactions")


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published scores with their input columns."""
    return read_table(spark, data_dir, "scored_transactions")


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every model's validation predictions."""
    return read_table(spark, data_dir, "validation_scores")


def load_split_inputs(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Return the labelled rows that ``split_members`` assigns to ``splits`` (default: all)."""
    split_members_df = read_table(spark, data_dir, "split_members")
    return split_rows(
        raw_transactions(spark, data_dir), split_members_df, splits or SPLITS
    )


def load_split_features(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Return the labelled rows in ``splits`` with engineered features, for repeated scans.

    Only the narrow join result is checkpointed, because recomputing the features is cheaper
    than reading them back.
    """
    return engineer_features(materialize(load_split_inputs(spark, data_dir, *splits)))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split`` column."""
    return df.where(f"split = {literal(split)}").drop("split")


def frozen_model(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> FrozenModel:
    """Load a frozen model by name."""
    return ModelTables.read(spark, data_dir, model_name).load(model_name)
