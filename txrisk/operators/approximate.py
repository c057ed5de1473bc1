"""Approximate statistics with bounded error that shuffle summaries instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.columns import AUDITED_COLUMNS, LABEL
from txrisk.frames import FLOATING_TYPES, aggregate_rows, with_sql_columns, nan_to_null
from txrisk.functions.missing import null_if_non_finite
from txrisk.functions.ratios import ratio_or_zero
from txrisk.functions.sql import (
    literal,
    literal_array,
    to_aliased_columns,
    over,
    quote_identifier,
)
from txrisk.operators.confusion import filter_evaluable
from txrisk.operators.distributions import Distributions
from txrisk.operators.profiling import (
    NULL_DOUBLE,
    PERCENTILES,
    select_labelled_values,
    finite_value_exprs,
)
from txrisk.operators.ranking import (
    ALERT_COUNT_EXPR,
    AUC_TERMS,
    AUC_AGGREGATES,
    CLASS_COUNT_AGGREGATES,
    rank_scores,
)
from txrisk.runtime import materialize, get_parallelism

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
MEDIAN_RANK_ERROR = 0.001
# Fine enough that the first histogram pass usually finds the median within MEDIAN_RANK_ERROR.
MEDIAN_BINS_PER_DOUBLING = 512
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
SKETCHES_PER_TASK_SLOT = 4

SCORE_BINS_PER_LOG_ODDS = 256
AVERAGE_PRECISION_TOLERANCE = 0.01
ROC_AUC_TOLERANCE = 0.002


def approx_column_profile(
    df: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Return each column's exact null count and range, and estimated distinct count and median."""
    selected_df = nan_to_null(df.select(*columns))
    numeric_stats = _compute_ranges_and_medians(selected_df)

    def build_profile_exprs(name: str, data_type: str) -> dict[str, str]:
        column = quote_identifier(name)
        # Hash the values first: hll_sketch_agg rejects doubles and ignores empty strings.
        hashed = f"xxhash64({column}{' + 0D' if data_type in FLOATING_TYPES else ''})"
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, {hashed}), {DISTINCT_SKETCH_BITS})"
        min_value, max_value, median = (
            map(literal, numeric_stats[name])
            if name in numeric_stats
            else [NULL_DOUBLE] * 3
        )
        return {
            "column_name": literal(name),
            "missing_count": f"count_if({column} IS NULL)",
            "approx_unique_values": f"hll_sketch_estimate({sketch})",
            "min_value": min_value,
            "max_value": max_value,
            "approx_median": median,
        }

    return aggregate_rows(
        _limit_partitions(selected_df),
        (build_profile_exprs(*column) for column in selected_df.dtypes),
    )


def approx_quantiles_by_class(
    df: DataFrame,
    column: str = "amount",
    label: str = LABEL,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of a column's finite values, using a separate sketch per class."""
    values_df = select_labelled_values(
        _limit_partitions(df),
        null_if_non_finite(f"double({quote_identifier(column)})"),
        label,
    )
    fractions = literal_array(percentile / 100 for percentile in percentiles)
    quantiles_expr = f"percentile_approx(value, {fractions}, {QUANTILE_ACCURACY})"
    return (
        values_df.groupBy(label)
        .agg(*to_aliased_columns(size="count(*)", estimates=quantiles_expr))
        .selectExpr(label, "size", "posexplode_outer(estimates) AS (slot, estimate)")
        .selectExpr(
            label,
            f"int({literal_array(percentiles)}[slot]) AS percentile_no",
            f"size AS {quote_identifier(f'{column}_count')}",
            f"estimate AS {quote_identifier(f'approx_{column}')}",
        )
    )


def approx_ranking_quality(
    scored_df: DataFrame,
    by: Sequence[str] = ("model_name",),
    average_precision_tolerance: float = AVERAGE_PRECISION_TOLERANCE,
    roc_auc_tolerance: float = ROC_AUC_TOLERANCE,
) -> DataFrame:
    """Estimate average precision and ROC AUC per non-null group, within the given tolerances.

    Scores are bucketed into a bounded number of log-odds bins, which are narrowest near 0 and 1,
    and scores in the same bin are treated as ties. The bin counts also bound the resulting error;
    groups whose bound exceeds a tolerance fall back to exact ranking.
    """
    estimates_df = materialize(_compute_binned_auc(scored_df, by))
    within_tolerance = (
        f"precision_error <= {literal(average_precision_tolerance)}"
        f" AND roc_error <= {literal(roc_auc_tolerance)}"
    )
    auc_df = estimates_df.where(within_tolerance).drop("precision_error", "roc_error")
    fallback_groups_df = estimates_df.where(f"NOT ({within_tolerance})").select(*by)
    if not fallback_groups_df.isEmpty():
        exact_auc_df = rank_scores(
            scored_df.join(fallback_groups_df, list(by), "left_semi"), by
        ).areas()
        auc_df = auc_df.unionByName(exact_auc_df)
    return auc_df.withColumnsRenamed(
        {
            "pr_auc_average_precision": "approx_average_precision",
            "roc_auc": "approx_roc_auc",
        }
    )


def _compute_ranges_and_medians(df: DataFrame) -> dict[str, tuple[float, float, float]]:
    numeric_exprs = finite_value_exprs(df)
    if not numeric_exprs:
        return {}
    distributions = Distributions(df, numeric_exprs, MEDIAN_BINS_PER_DOUBLING)
    median_ranks = [
        (name, (size - 1) // 2) for name, size in distributions.sizes.items() if size
    ]
    return {
        name: (
            distributions.moments(name).low,
            distributions.moments(name).high,
            median,
        )
        for (name, _), median in distributions.values_at(
            median_ranks, MEDIAN_RANK_ERROR
        ).items()
    }


def _compute_binned_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    score_bin = f"""CASE WHEN risk_score = 0 THEN double('-inf')
                         WHEN risk_score = 1 THEN double('inf')
                         ELSE floor({SCORE_BINS_PER_LOG_ODDS} * ln(risk_score / (1 - risk_score)))
                    END"""
    bins_df = (
        filter_evaluable(scored_df)
        .groupBy(*by, *to_aliased_columns(bin=score_bin))
        .agg(
            *to_aliased_columns(
                **CLASS_COUNT_AGGREGATES, merged="min(risk_score) < max(risk_score)"
            )
        )
    )
    running_window = over(by, "bin DESC ROWS UNBOUNDED PRECEDING")
    cumulative_df = with_sql_columns(
        bins_df,
        **{
            f"running_{name}": f"sum({name}) {running_window}"
            for name in CLASS_COUNT_AGGREGATES
        },
    )

    # These bound the exact precision at each positive, regardless of the order within its bin.
    max_precision = f"running_positives / ({ALERT_COUNT_EXPR} - negatives)"
    min_precision = (
        f"(running_positives - positives + 1) / ({ALERT_COUNT_EXPR} - positives + 1)"
    )
    precision_error_sum = f"sum(IF(merged AND positives > 0, positives * ({max_precision} - {min_precision}), 0))"
    roc_error_sum = "sum(IF(merged, positives / 2 * negatives, 0))"
    return (
        with_sql_columns(cumulative_df, **AUC_TERMS)
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                row_count="sum(positives + negatives)",
                positives="sum(positives)",
                **AUC_AGGREGATES,
                precision_error=ratio_or_zero(precision_error_sum, "sum(positives)"),
                roc_error=ratio_or_zero(
                    roc_error_sum, "double(sum(positives)) * sum(negatives)"
                ),
            )
        )
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so the number of sketches to merge scales with cluster size, not table size."""
    return df.coalesce(SKETCHES_PER_TASK_SLOT * get_parallelism(df.sparkSession))
