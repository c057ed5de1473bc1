"""Derive features from a transaction's amount and balances."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import CATEGORICAL_FEATURES, INPUT_COLUMNS, ROW_ID
from txrisk.frames import (
    aggregate_rows,
    with_sql_columns,
    non_finite_to_null,
    nan_to_null,
    create_local_df,
)
from txrisk.functions.ratios import percent
from txrisk.functions.sql import literal, to_aliased_columns


def _balance_ratio_expr(value: str, balance: str) -> str:
    return f"IF({balance} > 0, {value} / {balance}, 0D)"


def _zero_flag_expr(balance: str) -> str:
    return f"tinyint({balance} <=> 0D)"


def _log1p_expr(value: str) -> str:
    # Use IF to preserve nulls; greatest() would turn them into 0.
    return f"log1p(IF({value} < 0, 0D, {value}))"


_BEFORE = "oldbalanceOrg"
_AFTER = "newbalanceOrig"
_BALANCE_CHANGE_EXPR = f"({_BEFORE} - {_AFTER})"

# The name and SQL expression of each derived feature, in the order that models expect.
DERIVED_FEATURES = {
    "balance_change_orig": _BALANCE_CHANGE_EXPR,
    "balance_change_minus_amount": f"{_BALANCE_CHANGE_EXPR} - amount",
    "amount_to_oldbalance_ratio": _balance_ratio_expr("amount", _BEFORE),
    "amount_to_newbalance_ratio": _balance_ratio_expr("amount", _AFTER),
    "balance_change_to_oldbalance_ratio": _balance_ratio_expr(
        _BALANCE_CHANGE_EXPR, _BEFORE
    ),
    "is_zero_oldbalanceOrg": _zero_flag_expr(_BEFORE),
    "is_zero_newbalanceOrig": _zero_flag_expr(_AFTER),
    "log_amount": _log1p_expr("amount"),
    "log_oldbalanceOrg": _log1p_expr(_BEFORE),
    "log_newbalanceOrig": _log1p_expr(_AFTER),
    "log_abs_balance_change": f"log1p(abs({_BALANCE_CHANGE_EXPR}))",
}
NUMERIC_FEATURES = (
    *(name for name in INPUT_COLUMNS if name not in CATEGORICAL_FEATURES),
    *DERIVED_FEATURES,
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def engineer_features(df: DataFrame, single_precision: bool = False) -> DataFrame:
    """Add the derived features, then replace NaN and infinite values with null.

    This is a pure projection, so it also works on streaming DataFrames. ``single_precision``
    casts the inputs and results from double to float, which halves their size.
    """
    if single_precision:
        features_df = _cast_doubles_to_float(
            with_sql_columns(
                nan_to_null(_cast_doubles_to_float(df)), **DERIVED_FEATURES
            )
        )
    else:
        features_df = with_sql_columns(nan_to_null(df), **DERIVED_FEATURES)
    return non_finite_to_null(features_df)


def feature_validation(engineered_df: DataFrame) -> DataFrame:
    """Count the null and infinite values of each derived feature."""
    feature_aggregates = (
        {
            "engineered_feature": literal(name),
            "row_count": "count(*)",
            "missing_count": f"count_if({name} IS NULL)",
            "missing_percentage": percent(f"count_if({name} IS NULL)", "count(*)", 6),
            "infinite_count": f"count_if(abs({name}) = double('inf'))",
        }
        for name in DERIVED_FEATURES
    )
    return aggregate_rows(engineered_df, feature_aggregates)


def engineering_summary(cleaned_df: DataFrame, engineered_df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts before and after feature engineering."""
    columns_before, columns_after = (
        len(df.drop(ROW_ID).columns) for df in (cleaned_df, engineered_df)
    )
    union_df = cleaned_df.selectExpr("FALSE AS derived").union(
        engineered_df.selectExpr("TRUE AS derived")
    )
    return union_df.agg(
        *to_aliased_columns(
            rows_before_engineering="count_if(NOT derived)",
            rows_after_engineering="count_if(derived)",
            columns_before_engineering=str(columns_before),
            columns_after_engineering=str(columns_after),
            engineered_features_added=str(columns_after - columns_before),
        )
    )


def feature_list(spark: SparkSession) -> DataFrame:
    """List the model features with their type, numeric features first."""
    rows = [
        (name, "Numeric" if name in NUMERIC_FEATURES else "Categorical")
        for name in FEATURES
    ]
    return create_local_df(spark, rows, "feature_name string, feature_group string")


def feature_value_exprs(feature: str) -> tuple[str, str]:
    """Return SQL for a feature's numeric and string values; the inapplicable one is null."""
    if feature in CATEGORICAL_FEATURES:
        return "double(NULL)", feature
    return f"double({feature})", "string(NULL)"


def _cast_doubles_to_float(df: DataFrame) -> DataFrame:
    double_columns = (
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name in NUMERIC_FEATURES
    )
    return with_sql_columns(df, **{name: f"float({name})" for name in double_columns})
