"""Report target leakage and check that excluded columns do not reach the model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import (
    EXCLUDED_COLUMNS,
    IDENTIFIER_COLUMNS,
    INPUT_COLUMNS,
    LABEL,
    LEAKAGE_COLUMNS,
    METADATA,
    SEQUENCE_COLUMN,
)
from txrisk.errors import LeakageError
from txrisk.frames import create_local_df, unpivot_columns
from txrisk.functions.missing import null_if_non_finite, null_if_nan
from txrisk.functions.ratios import percent, ratio
from txrisk.functions.sql import literal, to_aliased_columns, quote_identifier
from txrisk.operators.cleaning import filter_labelled
from txrisk.operators.profiling import distinct_counts

# Terms indicating that the metadata text contains an upstream risk assessment.
METADATA_LEAKAGE_TERMS = ("risk_score", "layering")


def positive_rate_by_group(
    frame: DataFrame, column: str, label: str = LABEL
) -> DataFrame:
    """Return the labelled count, positive count and positive rate per non-null column value."""
    return _aggregate_label_rates(
        frame.where(f"{quote_identifier(column)} IS NOT NULL"), [column], label
    )


def identifier_leakage(
    frame: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS, label: str = LABEL
) -> DataFrame:
    """Return the positive rate per identifier column and account, which a model could memorise."""
    accounts_df = unpivot_columns(
        filter_labelled(frame, label), columns, "account", keep=[label]
    )
    return _aggregate_label_rates(
        accounts_df.where("account IS NOT NULL"), ["column_name", "account"], label
    )


def identifier_cardinality(
    frame: DataFrame,
    columns: Sequence[str] = IDENTIFIER_COLUMNS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each identifier's distinct count and its ratio to the row count.

    Pass ``counts`` to reuse precomputed ``unique_values`` and ``row_count`` for each column.
    """
    counts = distinct_counts(frame, columns) if counts is None else counts
    names_df = create_local_df(
        frame.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(counts, "column_name", "left").select(
        "column_name",
        *to_aliased_columns(
            unique_values="coalesce(unique_values, 0)",
            cardinality_ratio=ratio("unique_values", "row_count", decimals=6),
        ),
    )


def label_crosstab(frame: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Count the rows of each class for each non-null value of a column."""
    return (
        filter_labelled(frame, label)
        .where(f"{quote_identifier(column)} IS NOT NULL")
        .groupBy(column)
        .agg(
            *to_aliased_columns(
                target_0=f"count_if({label} = 0)", target_1=f"count_if({label} = 1)"
            )
        )
    )


def proxy_score_leakage(frame: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """Return one row with a suspected proxy score's missing-value statistics and class means."""
    return frame.agg(*to_aliased_columns(**proxy_score_aggregates(column, label)))


def proxy_score_aggregates(column: str, label: str = LABEL) -> dict[str, str]:
    """Return the aggregates of :func:`proxy_score_leakage`, so that reports can share a scan."""
    missing_count = f"count_if({null_if_nan(quote_identifier(column))} IS NULL)"
    score = null_if_non_finite(quote_identifier(column))
    return {
        "missing_count": missing_count,
        "missing_percent": percent(missing_count, "count(*)", 4),
        "mean_when_target_0": f"avg({score}) FILTER (WHERE {label} = 0)",
        "mean_when_target_1": f"avg({score}) FILTER (WHERE {label} = 1)",
    }


def text_column_audit(
    frame: DataFrame,
    column: str = METADATA,
    terms: Sequence[str] = METADATA_LEAKAGE_TERMS,
) -> DataFrame:
    """Profile a text column and count the rows that contain each of ``terms`` as a substring."""
    return frame.agg(*to_aliased_columns(**text_column_aggregates(column, terms)))


def text_column_aggregates(
    column: str = METADATA, terms: Sequence[str] = METADATA_LEAKAGE_TERMS
) -> dict[str, str]:
    """Return the aggregates of :func:`text_column_audit`, so that reports can share a scan."""
    text = quote_identifier(column)
    match_counts = {
        term: f"count_if(contains({text}, {literal(term)}))" for term in terms
    }
    return {
        "row_count": "count(*)",
        f"rows_with_{column}": f"count({text})",
        "mean_characters_per_row": f"sum(length({text})) div nullif(count({text}), 0)",
        "max_characters_per_row": f"bigint(max(length({text})))",
        **{f"rows_with_{term}": count for term, count in match_counts.items()},
        **{
            f"contains_{term}_field": f"{count} > 0"
            for term, count in match_counts.items()
        },
    }


def column_decisions(spark: SparkSession) -> DataFrame:
    """List each source column's role and whether it is used as a model input."""
    roles = (
        ((LABEL,), "Label", "Target"),
        (LEAKAGE_COLUMNS, "Leakage", "Exclude"),
        (IDENTIFIER_COLUMNS, "Identifier", "Exclude"),
        ((SEQUENCE_COLUMN,), "Sequence counter", "Exclude"),
        (INPUT_COLUMNS, "Input", "Keep"),
    )
    rows = [(name, role, decision) for names, role, decision in roles for name in names]
    return create_local_df(
        spark, rows, "column_name string, role string, decision string"
    )


def check_excluded_columns(
    frame: DataFrame, excluded: Sequence[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Raise ``LeakageError`` if ``frame`` has an excluded column; otherwise return an audit row."""
    present_columns = {name.lower() for name in frame.columns}
    leaked_columns = [name for name in excluded if name.lower() in present_columns]
    if leaked_columns:
        raise LeakageError(
            f"Excluded columns would reach the model: {', '.join(leaked_columns)}."
        )
    rows = [("PASSED", ", ".join(excluded))]
    return create_local_df(
        frame.sparkSession, rows, "status string, columns_checked string"
    )


def _aggregate_label_rates(
    frame: DataFrame, group_keys: Sequence[str], label: str
) -> DataFrame:
    labelled_count = f"count_if({label} IN (0, 1))"
    positive_count = f"count_if({label} = 1)"
    return frame.groupBy(*group_keys).agg(
        *to_aliased_columns(
            transactions=labelled_count,
            laundering_positive=positive_count,
            positive_rate=ratio(positive_count, labelled_count),
        )
    )
