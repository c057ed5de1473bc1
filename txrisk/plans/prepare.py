"""Clean raw transactions, engineer features and write the train, validation and test splits."""

from pyspark.sql import DataFrame

from txrisk.columns import LABEL, ROW_ID, SOURCE_COLUMNS
from txrisk.errors import LeakageError
from txrisk.frames import require_columns
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.functions.sql import literal
from txrisk.operators import cleaning, features, splits
from txrisk.operators.leakage import column_decisions, check_excluded_columns
from txrisk.operators.profiling import class_distribution
from txrisk.operators.sampling import stratified_split
from txrisk.sources.workspace import Workspace

CLEANED = "cleaned"
ENGINEERED = "engineered"
SPLIT_ROWS = "splits"


def clean_dataset(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite and return the cleaned table, and report on the dropped rows and columns."""
    require_columns(raw_df, (ROW_ID, *SOURCE_COLUMNS), "the raw transactions")
    cleaned_df = cleaning.clean(raw_df)
    leakage_check_df = check_excluded_columns(cleaned_df)
    cleaned_df = workspace.write_table(CLEANED, cleaned_df)
    workspace.write_reports(
        column_decisions=column_decisions(workspace.spark),
        cleaning_summary=cleaning.cleaning_summary(raw_df, cleaned_df),
        missing_value_report=cleaning.missing_value_report(raw_df),
        leakage_check=leakage_check_df,
    )
    return cleaned_df


def engineer_dataset(workspace: Workspace) -> DataFrame:
    """Derive features from the cleaned table, then overwrite and return the engineered table."""
    cleaned_df = workspace.read_table(CLEANED)
    leakage_check_df = check_excluded_columns(cleaned_df)
    require_columns(cleaned_df, (ROW_ID, *cleaning.DEDUP_KEY), "the cleaned table")
    engineered_df = workspace.write_table(
        ENGINEERED, features.engineer_features(cleaned_df)
    )
    workspace.write_reports(
        engineering_input_check=leakage_check_df,
        feature_validation=features.feature_validation(engineered_df),
        engineering_summary=features.engineering_summary(cleaned_df, engineered_df),
        engineered_class_distribution=class_distribution(engineered_df),
    )
    return engineered_df


def split_dataset(workspace: Workspace, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the engineered table, then overwrite, validate and return the splits.

    The output is partitioned by split, so each one can be read without scanning the other two.
    """
    engineered_df = workspace.read_table(ENGINEERED)
    require_columns(
        engineered_df, (ROW_ID, LABEL, *features.FEATURES), "the engineered table"
    )
    splits_df = stratified_split(engineered_df, seed)
    stored_df = workspace.write_table(SPLIT_ROWS, splits_df, partition_by=["split"])
    reports = workspace.write_reports(
        feature_list=features.feature_list(workspace.spark),
        split_distribution=splits.split_distribution(stored_df, LABEL),
        split_integrity=splits.split_integrity(engineered_df, stored_df),
    )
    _require_no_overlap(reports["split_integrity"])
    return stored_df


def read_split(workspace: Workspace, split: str) -> DataFrame:
    """Read one stored split, renaming the label column to ``true_label``."""
    df = workspace.read_table(SPLIT_ROWS).where(f"split = {literal(split)}")
    return df.drop("split").withColumnRenamed(LABEL, "true_label")


def verify_splits(
    source_df: DataFrame,
    assignments_df: DataFrame,
    workspace: Workspace,
    strict: bool = False,
) -> DataFrame:
    """Write and return the split integrity report; if ``strict``, raise when splits overlap."""
    integrity_df = workspace.write_report(
        "split_integrity", splits.split_integrity(source_df, assignments_df)
    )
    if strict:
        _require_no_overlap(integrity_df)
    return integrity_df


def _require_no_overlap(integrity_df: DataFrame) -> None:
    if not integrity_df.first().no_overlap_confirmed:
        raise LeakageError(
            "Some rows are in more than one split; see the split_integrity report."
        )
