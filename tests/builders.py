"""Builders for small synthetic test DataFrames."""

from txrisk.columns import RAW_SCHEMA, ROW_ID, SCORED_SCHEMA, SOURCE_COLUMNS
from txrisk.frames import create_local_df

NAN, INF = float("nan"), float("inf")

# A synthetic transaction; the account numbers are fictitious.
DEFAULT_TRANSACTION = {
    "step": 0,
    "type": "CARD",
    "amount": 10.0,
    "category": "Food",
    "nameOrig": "C1",
    "nameDest": "M1",
    "oldbalanceOrg": 100.0,
    "newbalanceOrig": 90.0,
    "isFraud": 0,
    "isMoneyLaundering": 0,
    "laundering_typology": "normal",
    "metadata": "{}",
    "fraud_probability": 0.0,
    "hour": 12,
    "day_of_week": 0,
    "day_of_month": 1,
    "month": 5,
}
DEFAULT_SCORED_TRANSACTION = {**DEFAULT_TRANSACTION, "true_label": 0, "risk_score": 0.0}
CSV_HEADER = ",".join(SOURCE_COLUMNS)


def transactions(spark, *overrides):
    """Return one raw row per dict of overrides to the default transaction, with IDs from 0."""
    return _build_table(spark, RAW_SCHEMA, DEFAULT_TRANSACTION, overrides)


def scored_transactions(spark, *overrides):
    """Return one scored row per dict of overrides to the default transaction, with IDs from 0."""
    return _build_table(spark, SCORED_SCHEMA, DEFAULT_SCORED_TRANSACTION, overrides)


def scores(spark, *pairs):
    """Return one scored row per ``(label, score)`` pair."""
    return scored_transactions(
        spark, *({"true_label": label, "risk_score": score} for label, score in pairs)
    )


def labelled_ids(spark, n_positives, n_negatives, label_col="true_label"):
    """Return a DataFrame of row IDs and binary labels, positives first."""
    ids_df = spark.range(n_positives + n_negatives)
    return ids_df.selectExpr(
        f"id AS {ROW_ID}", f"tinyint(id < {n_positives}) AS {label_col}"
    )


def csv_line(columns=SOURCE_COLUMNS, **texts):
    """Return the default transaction as a CSV line, overriding the given fields with raw text."""
    return ",".join(
        str(texts.get(name, DEFAULT_TRANSACTION.get(name))) for name in columns
    )


def collect_column(df, column, order_by=ROW_ID):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_by_key(df, key):
    """Collect the rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def _build_table(spark, schema, defaults, overrides):
    columns = [field.split()[0] for field in schema.split(",")]
    rows = (
        {**defaults, ROW_ID: row_id, **override}
        for row_id, override in enumerate(overrides)
    )
    return create_local_df(
        spark, ([row[name] for name in columns] for row in rows), schema
    )
