"""Data profiling operators for the data quality reports."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txrisk.columns import (
    AUDITED_COLUMNS,
    CATEGORICAL_FEATURES,
    LABEL,
    METADATA,
    ROW_ID,
    SEQUENCE_COLUMN,
    SOURCE_COLUMNS,
    SOURCE_TYPES,
)
from txrisk.frames import (
    with_sql_columns,
    expand_rows,
    nan_to_null,
    create_local_df,
    unpivot_columns,
)
from txrisk.functions.missing import null_if_non_finite, null_if_nan
from txrisk.functions.ratios import percent, ratio
from txrisk.functions.sql import (
    literal,
    literal_array,
    to_aliased_columns,
    over,
    quote_identifier,
)
from txrisk.operators.cleaning import filter_labelled
from txrisk.operators.distributions import Distributions

PERCENTILES = (25, 50, 75, 95, 99)
HISTOGRAM_BINS = 60

NULL_DOUBLE = "double(NULL)"


def finite_value_exprs(frame: DataFrame) -> dict[str, str]:
    """Map each numeric column to an expression that casts to double and nulls non-finite values."""
    return {
        field.name: null_if_non_finite(f"double({quote_identifier(field.name)})")
        for field in frame.schema
        if isinstance(field.dataType, NumericType)
    }


def shape_aggregates(raw: DataFrame) -> dict[str, str]:
    """Return aggregate expressions for size, unexpected columns, missing cells and class counts."""
    file_columns = [name for name in raw.columns if name != ROW_ID]
    unexpected_columns = [name for name in file_columns if name not in SOURCE_COLUMNS]
    value_exprs = (
        null_if_nan(name) if SOURCE_TYPES[name] == "double" else name
        for name in AUDITED_COLUMNS
    )
    return {
        "row_count": "count(*)",
        "columns_in_file": str(len(file_columns)),
        "columns_loaded_for_audit": str(len(AUDITED_COLUMNS)),
        "columns_excluded": literal(METADATA),
        "unexpected_columns": literal(", ".join(unexpected_columns) or "none"),
        "missing_cells": " + ".join(
            f"count_if({expr} IS NULL)" for expr in value_exprs
        ),
        "positives": f"count_if({LABEL} = 1)",
        "negatives": f"count_if({LABEL} = 0)",
        "unlabelled_rows": f"count(*) - count_if({LABEL} IN (0, 1))",
    }


def distinct_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row, null and distinct non-null counts for each column.

    All columns share one shuffle, and duplicate values are combined map-side before it. An empty
    input returns no rows.
    """
    dtypes = dict(frame.dtypes)
    lossless_double_types = ("tinyint", "smallint", "int", "float", "double")

    def build_value_row(index: int, name: str) -> dict[str, str]:
        if dtypes[name] in lossless_double_types:
            return {
                "slot": str(index),
                "number": f"double({quote_identifier(name)})",
                "text": "string(NULL)",
            }
        return {
            "slot": str(index),
            "number": NULL_DOUBLE,
            "text": f"string({quote_identifier(name)})",
        }

    count_exprs = {
        "row_count": "sum(copies)",
        "missing_count": "sum(IF(number IS NULL AND text IS NULL, copies, 0))",
        "unique_values": "count(number) + count(text)",
    }
    return (
        expand_rows(
            frame, (build_value_row(index, name) for index, name in enumerate(columns))
        )
        .groupBy("slot", "number", "text")
        .agg(*to_aliased_columns(copies="count(*)"))
        .groupBy("slot")
        .agg(*to_aliased_columns(**count_exprs))
        .selectExpr(f"{literal_array(columns)}[slot] AS column_name", *count_exprs)
    )


def column_profile(
    frame: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Compute exact missing counts, distinct counts and finite-value statistics per column."""
    selected_df = nan_to_null(frame.select(*columns))
    numeric_exprs = finite_value_exprs(selected_df)
    statistics = (
        _compute_summary_statistics(Distributions(selected_df, numeric_exprs))
        if numeric_exprs
        else {}
    )
    rows = [
        (name, dtype, *statistics.get(name, [None] * 5))
        for name, dtype in selected_df.dtypes
    ]
    schema = """column_name string, data_type string, min_value double, max_value double,
                mean_value double, median_value double, std_value double"""
    stats_df = create_local_df(frame.sparkSession, rows, schema)
    return stats_df.join(
        distinct_counts(selected_df, columns), "column_name", "left"
    ).select(
        "column_name",
        "data_type",
        *to_aliased_columns(
            missing_count="coalesce(missing_count, 0)",
            missing_percent=percent("missing_count", "row_count", 6),
            unique_values="coalesce(unique_values, 0)",
        ),
        *stats_df.columns[2:],
    )


def duplicate_audit(
    frame: DataFrame,
    columns: Sequence[str] = AUDITED_COLUMNS,
    ignore: str = SEQUENCE_COLUMN,
) -> DataFrame:
    """Count the rows that deduplicating on ``columns`` would drop, with and without ``ignore``."""
    return (
        nan_to_null(frame.select(*columns))
        .groupBy(*columns)
        .agg(*to_aliased_columns(copies="count(*)"))
        .groupBy(*(name for name in columns if name != ignore))
        .agg(*to_aliased_columns(copies="sum(copies)", variants="count(*)"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies - variants), 0) AS exact_duplicate_rows_all_loaded_columns",
            f"coalesce(sum(copies - 1), 0) AS {quote_identifier(f'duplicate_rows_ignoring_{ignore}')}",
        )
    )


def class_distribution(frame: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the row count, percentage of all rows and imbalance ratio for each class present."""
    class_counts = to_aliased_columns(
        negatives=f"count_if({label} = 0)", positives=f"count_if({label} = 1)"
    )
    return class_distribution_from_counts(
        frame.agg(*to_aliased_columns(row_count="count(*)"), *class_counts)
    )


def class_distribution_from_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot one row of ``row_count``, ``negatives`` and ``positives`` into a row per class."""
    imbalance_ratio = ratio("negatives", "greatest(positives, 1)", decimals=2)
    classes = ((0, "Normal (0)", "negatives"), (1, "Money laundering (1)", "positives"))
    row_exprs = (
        {
            "target_value": f"tinyint({label_value})",
            "label_text": literal(label_text),
            "row_count": count_column,
            "percentage": percent(count_column, "row_count", 6),
            "imbalance_ratio_negative_to_positive": imbalance_ratio,
        }
        for label_value, label_text, count_column in classes
    )
    return expand_rows(counts_df, row_exprs).where("row_count > 0")


def categorical_levels(
    frame: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Rank each column's levels by descending frequency and by ascending positive rate."""
    positive_rate = ratio(
        f"count_if({label} = 1)", f"count_if({label} IN (0, 1))", decimals=6
    )
    levels_df = (
        unpivot_columns(frame, columns, "level_text", keep=[label])
        .groupBy("column_name", "level_text")
        .agg(
            *to_aliased_columns(
                row_count="count(*)", laundering_positive_rate=positive_rate
            )
        )
    )
    partition_by = ["column_name"]
    # The windows run over one row per level. Nulls count towards the total but are not ranked.
    percentages_df = levels_df.selectExpr(
        "column_name",
        "level_text",
        "row_count",
        f"{percent('row_count', f'sum(row_count) {over(partition_by)}', 4)} AS percent_of_rows",
        "laundering_positive_rate",
    )
    return with_sql_columns(
        percentages_df.where("level_text IS NOT NULL"),
        frequency_rank=f"row_number() {over(partition_by, 'row_count DESC, level_text')}",
        rate_rank=f"row_number() {over(partition_by, 'laundering_positive_rate NULLS LAST, level_text')}",
    )


def temporal_coverage(raw: DataFrame) -> DataFrame:
    """Return one row with the steps, hours, months and weekdays that the table covers."""

    def distinct_values_expr(name: str) -> str:
        # collect_set is bounded here because a tinyint has at most 256 distinct values.
        return (
            f"array_join(CAST(sort_array(collect_set({name})) AS array<string>), ', ')"
        )

    return (
        raw.select("step", "hour", "month", "day_of_week")
        .distinct()
        .agg(
            *to_aliased_columns(
                step_min="min(step)",
                step_max="max(step)",
                unique_steps="count(DISTINCT step)",
                hour_min="int(min(hour))",
                hour_max="int(max(hour))",
                months_present=distinct_values_expr("month"),
                day_of_week_present=distinct_values_expr("day_of_week"),
            )
        )
    )


def describe_by_class(
    frame: DataFrame,
    column: str = "amount",
    label: str = LABEL,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute summary statistics and exact percentiles of a column's finite values per class."""
    values_df = select_labelled_values(
        frame, null_if_non_finite(f"double({quote_identifier(column)})"), label
    )
    class_exprs = {
        label_value: f"IF({label} = {label_value}, value, NULL)"
        for label_value in (0, 1)
    }
    quantiles = Distributions(values_df, class_exprs).quantiles(
        [percentile / 100 for percentile in percentiles]
    )

    def quantile_literal(label_value: int, index: int) -> str:
        return (
            literal(quantiles[label_value][index])
            if label_value in quantiles
            else NULL_DOUBLE
        )

    agg_exprs = {
        f"{column}_count": "count(*)",
        f"mean_{column}": "avg(value)",
        f"std_{column}": "stddev_samp(value)",
        f"min_{column}": "min(value)",
        **{
            f"p{percentile}": f"IF({label} = 1, {quantile_literal(1, index)}, {quantile_literal(0, index)})"
            for index, percentile in enumerate(percentiles)
        },
        f"max_{column}": "max(value)",
    }
    return values_df.groupBy(label).agg(*to_aliased_columns(**agg_exprs))


def log_histogram(
    frame: DataFrame,
    column: str = "amount",
    label: str = LABEL,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a density histogram of ``ln(1 + column)`` per class, over that class's own range."""
    values_df = select_labelled_values(
        frame, f"log1p({null_if_non_finite(quote_identifier(column))})", label
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(label).agg(
        *to_aliased_columns(
            low=f"min(value) - {padding}", high=f"max(value) + {padding}"
        )
    )
    # Safe to broadcast: there is one range for each of the two classes.
    binned_df = with_sql_columns(
        values_df.join(F.broadcast(ranges_df), label), width=f"(high - low) / {bins}"
    )
    # Round to the nearest bin edge, then compare against it to avoid floating-point misbinning.
    binned_df = with_sql_columns(binned_df, edge="int((value - low) / width + 0.5D)")
    bin_expr = f"least(edge + int(value >= low + edge * width), {bins})"
    bin_counts_expr = "map_from_entries(collect_list(struct(bin_no, size)))"
    histograms_df = (
        binned_df.groupBy(
            label, "low", "high", "width", *to_aliased_columns(bin_no=bin_expr)
        )
        .agg(*to_aliased_columns(size="count(*)"))
        .groupBy(label, "low", "high", "width")
        .agg(*to_aliased_columns(total="sum(size)", sizes=bin_counts_expr))
    )
    row_count = "coalesce(try_element_at(sizes, bin_no), 0)"
    return with_sql_columns(
        histograms_df, bin_no=f"explode(sequence(1, {bins}))"
    ).select(
        label,
        "bin_no",
        *to_aliased_columns(
            bin_low="low + (bin_no - 1) * width",
            bin_high=f"IF(bin_no = {bins}, high, low + bin_no * width)",
            row_count=row_count,
            density=f"{row_count} / total / width",
        ),
    )


def select_labelled_values(frame: DataFrame, value_expr: str, label: str) -> DataFrame:
    """Select ``label`` and ``value_expr`` (as ``value``) from labelled rows, dropping nulls."""
    return (
        filter_labelled(frame, label)
        .selectExpr(label, f"{value_expr} AS value")
        .where("value IS NOT NULL")
    )


def _compute_summary_statistics(distributions: Distributions) -> dict[str, tuple]:
    """Return the min, max, mean, median and sample standard deviation of each non-empty series."""
    statistics = {}
    for name, median in distributions.medians().items():
        moments = distributions.moments(name)
        count = distributions.sizes[name]
        std = math.sqrt(moments.squares / (count - 1)) if count > 1 else None
        statistics[name] = (moments.low, moments.high, moments.mean, median, std)
    return statistics
