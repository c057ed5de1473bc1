"""Threshold sweeps for the trade-off between detection and alert volume.

Thresholds are multiples of 0.01. Rows are first aggregated into at most 101 score buckets per
group, so a sweep costs the same whether it has one threshold or ninety-nine.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns
from txrisk.functions.decisions import DEFAULT_THRESHOLD
from txrisk.functions.sql import literal, literal_array, to_aliased_columns, over
from txrisk.operators.confusion import ALERTS_PER_10K, filter_evaluable
from txrisk.operators.ranking import (
    AUC_TERMS,
    AUC_AGGREGATES,
    CLASS_COUNT_AGGREGATES,
    METRICS,
    Ranking,
)

SWEEP_HUNDREDTHS = range(1, 100)
WORKLOAD_HUNDREDTHS = range(5, 100, 5)

# A score's bucket is the highest hundredth at or below it. Floating-point error makes
# floor(100 * score) map 0.29 to 28, so round to the nearest hundredth and compare against that.
_NEAREST_HUNDREDTH_EXPR = "int(risk_score * 100 + 0.5D)"
_SCORE_BUCKET_EXPR = (
    f"{_NEAREST_HUNDREDTH_EXPR} - int(risk_score < {_NEAREST_HUNDREDTH_EXPR} / 100)"
)


def threshold_sweep(
    ranking: Ranking, hundredths: Sequence[int] = SWEEP_HUNDREDTHS
) -> DataFrame:
    """Return each group's metrics at every threshold, including those that raise no alerts."""
    sum_exprs = {name: f"sum({name})" for name in (*CLASS_COUNT_AGGREGATES, *AUC_TERMS)}
    buckets_df = (
        with_sql_columns(ranking.steps, level=_SCORE_BUCKET_EXPR, **AUC_TERMS)
        .groupBy(*ranking.by, "level")
        .agg(*to_aliased_columns(**sum_exprs))
    )
    return _confusion_counts_by_threshold(
        buckets_df, ranking.by, hundredths, AUC_AGGREGATES
    ).select(
        *ranking.by,
        "threshold",
        *to_aliased_columns(**METRICS, alerts_per_10k_transactions=ALERTS_PER_10K),
    )


def workload_tradeoff(
    scored: DataFrame,
    hundredths: Sequence[int] = WORKLOAD_HUNDREDTHS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the true positives, false positives and false negatives at every threshold."""
    buckets_df = (
        filter_evaluable(scored)
        .groupBy(*by, *to_aliased_columns(level=_SCORE_BUCKET_EXPR))
        .agg(*to_aliased_columns(**CLASS_COUNT_AGGREGATES))
    )
    return _confusion_counts_by_threshold(buckets_df, by, hundredths, {}).select(
        *by,
        "threshold",
        *to_aliased_columns(
            caught="true_positives",
            false_alarms="false_positives",
            missed="false_negatives",
        ),
    )


def best_thresholds(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest F1 per group, breaking ties by the lowest threshold."""
    ranked_df = with_sql_columns(
        sweep_df, place=f"row_number() {over(by, 'f1_score DESC, threshold')}"
    )
    return ranked_df.where("place = 1").drop("place")


def compare_thresholds(ranking: Ranking, threshold: float) -> DataFrame:
    """Return the metrics at the default threshold and at the given one."""
    threshold_sources = (
        (DEFAULT_THRESHOLD, "Default"),
        (float(threshold), "Optimised"),
    )
    # If the two thresholds are equal, the same metrics row is emitted once per source.
    source_exprs = ", ".join(
        f"IF(threshold = {literal(value)}, '{source} {value:.2f}', NULL)"
        for value, source in threshold_sources
    )
    return ranking.measures(*{value for value, _ in threshold_sources}).select(
        *ranking.by,
        *to_aliased_columns(
            threshold_source=f"explode(array_compact(array({source_exprs})))"
        ),
        "threshold",
        *METRICS,
    )


def _confusion_counts_by_threshold(
    buckets_df: DataFrame,
    by: Sequence[str],
    hundredths: Sequence[int],
    group_aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute confusion counts per threshold from bucket counts, plus ``group_aggregates``."""

    def sum_buckets(column: str, comparison: str) -> str:
        term = f"IF(at.level {comparison} hundredth, at.{column}, 0L)"
        return f"aggregate(levels, 0L, (total, at) -> total + {term})"

    grouped_df = buckets_df.groupBy(*by).agg(
        *to_aliased_columns(
            levels="collect_list(struct(level, positives, negatives))",
            **group_aggregates,
        )
    )
    return with_sql_columns(
        with_sql_columns(grouped_df, hundredth=f"explode({literal_array(hundredths)})"),
        threshold="hundredth / 100",
        true_positives=sum_buckets("positives", ">="),
        false_positives=sum_buckets("negatives", ">="),
        false_negatives=sum_buckets("positives", "<"),
        true_negatives=sum_buckets("negatives", "<"),
    )
