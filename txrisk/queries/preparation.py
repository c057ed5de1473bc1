"""Queries for data cleaning, feature engineering, splitting and sampling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import LABEL, ROW_ID
from txrisk.frames import union_all
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.functions.sql import literal
from txrisk.models.tuning import FULL_BUDGET
from txrisk.operators import cleaning, features, sampling, splits
from txrisk.plans import prepare
from txrisk.queries.inputs import filter_split, raw_transactions, load_split_inputs
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.tables import read_table
from txrisk.sources.workspace import Workspace

# Standard samples as (name, split, size, seed).
SAMPLE_SPECS = (
    ("tuning", "train", FULL_BUDGET.sample_rows, DEFAULT_SEED),
    ("permutation", "test", 30_000, DEFAULT_SEED),
    ("shapley", "test", 1_500, 7),
)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table without leakage columns, unlabelled rows or duplicates."""
    raw_df = raw_transactions(spark, data_dir)
    return prepare.clean_dataset(raw_df, Workspace.scratch(spark, "clean"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed and retained by cleaning."""
    raw_df = raw_transactions(spark, data_dir)
    return cleaning.cleaning_summary(raw_df, cleaning.clean(raw_df))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each model input and report how they are handled."""
    return cleaning.missing_value_report(raw_transactions(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transactions and write them with balance, ratio, flag and log features."""
    workspace = Workspace.scratch(spark, "features")
    workspace.write_table(
        prepare.CLEANED, cleaning.clean(raw_transactions(spark, data_dir))
    )
    return prepare.engineer_dataset(workspace)


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the engineered features of the cleaned rows for missing and infinite values."""
    cleaned_df = cleaning.clean(raw_transactions(spark, data_dir))
    return features.feature_validation(features.engineer_features(cleaned_df))


def split_dataset(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Clean the data, engineer features and write an exactly stratified 70/15/15 split."""
    workspace = Workspace.scratch(spark, "split")
    cleaned_df = cleaning.clean(raw_transactions(spark, data_dir))
    workspace.write_table(prepare.ENGINEERED, features.engineer_features(cleaned_df))
    return prepare.split_dataset(workspace, seed).select(ROW_ID, LABEL, "split")


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class balance of each split in ``split_members``."""
    return splits.split_distribution(load_split_inputs(spark, data_dir))


def split_integrity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Verify that the split assignments are complete, disjoint and stratified."""
    split_members_df = read_table(spark, data_dir, "split_members")
    workspace = Workspace.scratch(spark, "integrity")
    return prepare.verify_splits(
        raw_transactions(spark, data_dir), split_members_df, workspace, strict
    )


def keep_positives_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows selected for each standard sample, always including all positives."""
    labels_df = _load_split_labels(spark, data_dir, "train", "test")

    def draw_sample(
        sample_name: str, split: str, sample_size: int, seed: int
    ) -> DataFrame:
        flagged_df = sampling.keep_positives_sample(
            filter_split(labels_df, split), sample_size, seed
        )
        return flagged_df.selectExpr(f"{literal(sample_name)} AS sample_name", "*")

    return union_all(
        run_concurrently(spark, (partial(draw_sample, *spec) for spec in SAMPLE_SPECS))
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    num_folds: int = FULL_BUDGET.folds,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the training rows to stratified cross-validation folds."""
    return sampling.stratified_folds(
        _load_split_labels(spark, data_dir, "train").drop("split"), num_folds, seed
    )


def _load_split_labels(
    spark: SparkSession, data_dir: str, *split_names: str
) -> DataFrame:
    return materialize(
        load_split_inputs(spark, data_dir, *split_names).select(
            ROW_ID, "true_label", "split"
        )
    )
