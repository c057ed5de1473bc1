"""Clean raw transactions into the modelling table and report what was removed."""

from pyspark.sql import DataFrame

from txrisk.columns import (
    CATEGORICAL_FEATURES,
    IDENTIFIER_COLUMNS,
    INPUT_COLUMNS,
    LABEL,
    LEAKAGE_COLUMNS,
    ROW_ID,
)
from txrisk.frames import aggregate_rows, with_sql_columns, nan_to_null
from txrisk.functions.ratios import percent
from txrisk.functions.sql import literal, to_aliased_columns

# Rows that match on these columns are duplicates to a model, even if their accounts differ.
DEDUP_KEY = (*INPUT_COLUMNS, LABEL)


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.where(f"{label} IN (0, 1)")


def select_model_inputs(raw_df: DataFrame) -> DataFrame:
    """Select the row ID, allowed inputs and label from labelled rows, converting NaN to null.

    Columns come from an allow-list, so new upstream columns cannot leak into the model.
    """
    labelled_df = filter_labelled(raw_df).select(ROW_ID, *DEDUP_KEY)
    return nan_to_null(with_sql_columns(labelled_df, **{LABEL: f"tinyint({LABEL})"}))


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate on ``DEDUP_KEY``, keeping the lowest row ID in each group."""
    deduplicated_df = df.groupBy(*DEDUP_KEY).agg(
        *to_aliased_columns(row_id=f"min({ROW_ID})")
    )
    return deduplicated_df.select(ROW_ID, *DEDUP_KEY)


def clean(raw_df: DataFrame) -> DataFrame:
    """Drop excluded columns, unlabelled rows and duplicates."""
    return deduplicate(select_model_inputs(raw_df))


def cleaning_summary(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return a one-row summary reconciling the raw count with unlabelled, duplicate and kept rows."""
    labels_df = raw_df.selectExpr("FALSE AS kept", LABEL).unionByName(
        cleaned_df.selectExpr("TRUE AS kept", LABEL)
    )
    raw_labelled_count = f"count_if(NOT kept AND {LABEL} IN (0, 1))"
    positive_count = f"count_if(kept AND {LABEL} = 1)"
    return labels_df.agg(
        *to_aliased_columns(
            rows_in_raw_dataset="count_if(NOT kept)",
            rows_removed_missing_target=f"count_if(NOT kept) - {raw_labelled_count}",
            duplicate_rows_removed=f"{raw_labelled_count} - count_if(kept)",
            rows_in_cleaned_dataset="count_if(kept)",
            columns_in_cleaned_dataset=str(len(cleaned_df.drop(ROW_ID).columns)),
            columns_excluded_for_leakage=str(len(LEAKAGE_COLUMNS)),
            columns_excluded_as_identifiers=str(len(IDENTIFIER_COLUMNS)),
            normal_transactions=f"count_if(kept AND {LABEL} = 0)",
            laundering_transactions=positive_count,
            positive_rate_percent=percent(positive_count, "count_if(kept)", 6),
        )
    )


def missing_value_report(raw_df: DataFrame) -> DataFrame:
    """Report each input column's missing count in labelled rows and its handling strategy."""
    row_exprs = (
        {
            "column_name": literal(name),
            "missing_count": f"count_if({name} IS NULL)",
            "handling": literal(
                "one_hot" if name in CATEGORICAL_FEATURES else "median_imputation"
            ),
        }
        for name in INPUT_COLUMNS
    )
    return aggregate_rows(select_model_inputs(raw_df), row_exprs)
