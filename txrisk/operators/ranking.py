"""Exact precision-recall curves, ROC curves and threshold-independent metrics for scored rows.

Rows are first aggregated by distinct score, so ties cross a threshold together and a score
shared by most rows causes no data skew. ``by`` lists the grouping columns, such as model, split
or fold; each group is evaluated separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns
from txrisk.functions.decisions import Threshold, is_alert, threshold_expr
from txrisk.functions.ratios import ratio, ratio_or_zero
from txrisk.functions.sql import (
    array_of,
    to_aliased_columns,
    quote_identifier,
    struct_of,
)
from txrisk.operators.confusion import QUALITY_METRICS, VOLUME_METRICS, filter_evaluable
from txrisk.operators.ordering import (
    compute_chunk_boundaries,
    assign_descending_chunks,
    add_running_totals,
)
from txrisk.runtime import materialize

CLASS_COUNT_AGGREGATES = {
    "positives": "count_if(true_label = 1)",
    "negatives": "count_if(true_label = 0)",
}

ALERT_COUNT_EXPR = "(running_positives + running_negatives)"
_IS_HIGHEST_SCORE = f"{ALERT_COUNT_EXPR} = positives + negatives"

# Each distinct score's contribution to PR AUC and ROC AUC. Precision is summed as a decimal so
# that the result does not depend on summation order and identical rankings tie exactly.
AUC_TERMS = {
    "precision_sum": (
        f"IF(positives > 0, CAST(positives * (running_positives / {ALERT_COUNT_EXPR}) AS decimal(38, 18)),"
        " NULL)"
    ),
    "ordered_pairs": "negatives * (running_positives - positives / 2)",
}
AUC_AGGREGATES = {
    "pr_auc_average_precision": ratio_or_zero(
        "double(sum(precision_sum))", "sum(positives)"
    ),
    "roc_auc": ratio("sum(ordered_pairs)", "double(sum(positives)) * sum(negatives)"),
}
METRICS = {
    **QUALITY_METRICS,
    **{name: name for name in AUC_AGGREGATES},
    **VOLUME_METRICS,
}


@dataclass(frozen=True)
class Ranking:
    """Class counts per group and distinct score, accumulated in descending score order.

    ``steps`` holds the ``positives`` and ``negatives`` at each ``risk_score``, along with the
    cumulative counts at or above that score (``running_``), the group totals (``total_``) and the
    counts at the next lower score (``next_``).
    """

    steps: DataFrame
    by: tuple[str, ...]

    def materialized(self) -> "Ranking":
        """Materialize the ranking so that it can be reused without recomputation."""
        return replace(self, steps=materialize(self.steps))

    def where(self, condition: str) -> "Ranking":
        """Filter the groups by a condition on the ``by`` columns."""
        return replace(self, steps=self.steps.where(condition))

    def areas(self) -> DataFrame:
        """Return each group's row count, positive count, average precision and ROC AUC.

        Average precision is the uninterpolated step sum, or 0 without positives. It differs from
        MLlib's ``areaUnderPR``, which uses binning and the trapezoidal rule. ROC AUC gives tied
        pairs half credit and is null when a class is absent.
        """
        count_exprs = {
            "row_count": "coalesce(sum(positives + negatives), 0)",
            "positives": "coalesce(sum(positives), 0)",
        }
        return (
            with_sql_columns(self.steps, **AUC_TERMS)
            .groupBy(*self.by)
            .agg(*to_aliased_columns(**count_exprs, **AUC_AGGREGATES))
        )

    def measures(self, *thresholds: Threshold) -> DataFrame:
        """Return all evaluation metrics per group and ``threshold``."""
        confusion_counts = array_of(map(_confusion_counts_expr, thresholds))
        totals_df = (
            with_sql_columns(self.steps, **AUC_TERMS)
            .groupBy(*self.by)
            .agg(*to_aliased_columns(**AUC_AGGREGATES, points=confusion_counts))
        )
        return totals_df.selectExpr(
            *map(quote_identifier, self.by), *AUC_AGGREGATES, "inline_outer(points)"
        ).select(*self.by, "threshold", *to_aliased_columns(**METRICS))

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at every distinct score, plus the zero-alert endpoint."""
        points_df = _build_curve_points(
            with_sql_columns(
                self.steps,
                no_skill="total_positives / (total_positives + total_negatives)",
            )
        )
        alert_count = "true_positives + false_positives"
        return points_df.select(
            *self.by,
            *to_aliased_columns(
                alerts=alert_count,
                threshold="threshold",
                true_positives="true_positives",
                precision=f"coalesce({ratio('true_positives', alert_count)}, 1D)",
                recall=ratio_or_zero("true_positives", "total_positives"),
                no_skill="no_skill",
            ),
        )

    def roc_curve(self, drop_redundant: bool = True) -> DataFrame:
        """Return the ROC points and origin, by default dropping points between identical steps."""
        same_as_next = "positives <=> next_positives AND negatives <=> next_negatives"
        is_corner = f"{_IS_HIGHEST_SCORE} OR NOT ({same_as_next})"
        points_df = _build_curve_points(
            self.steps.where(is_corner) if drop_redundant else self.steps
        )
        return points_df.select(
            *self.by,
            "true_positives",
            "false_positives",
            "threshold",
            *to_aliased_columns(
                true_positive_rate=ratio("true_positives", "total_positives"),
                false_positive_rate=ratio("false_positives", "total_negatives"),
            ),
        )


def rank_scores(scored: DataFrame, by: Sequence[str] = ()) -> Ranking:
    """Rank the rows that have a label and a valid score.

    ``scored`` is scanned twice: the first pass computes the chunk boundaries for partitioning.
    """
    return _build_ranking(
        _count_classes_by_score(scored, by),
        compute_chunk_boundaries(filter_evaluable(scored), "risk_score"),
        by,
    )


def rank_costly_scores(scored: DataFrame, by: Sequence[str] = ()) -> Ranking:
    """Rank lazily computed scores, materializing their counts so that inference runs only once."""
    counts_df = materialize(_count_classes_by_score(scored, by))
    return _build_ranking(
        counts_df, compute_chunk_boundaries(counts_df, "risk_score"), by
    )


def _count_classes_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        filter_evaluable(scored)
        .groupBy(*by, "risk_score")
        .agg(*to_aliased_columns(**CLASS_COUNT_AGGREGATES))
    )


def _build_ranking(
    counts_df: DataFrame, boundaries: Sequence[float], by: Sequence[str]
) -> Ranking:
    chunked_df = assign_descending_chunks(counts_df, "risk_score", boundaries)
    return Ranking(
        add_running_totals(chunked_df, "-risk_score", list(CLASS_COUNT_AGGREGATES), by),
        tuple(by),
    )


def _build_curve_points(steps_df: DataFrame) -> DataFrame:
    """Convert ranking steps to curve points, adding one origin point per group."""
    point = struct_of(
        threshold="risk_score",
        true_positives="running_positives",
        false_positives="running_negatives",
    )
    origin = struct_of(
        threshold="double(NULL)", true_positives="0L", false_positives="0L"
    )
    points = f"IF({_IS_HIGHEST_SCORE}, array({origin}, {point}), array({point}))"
    return steps_df.selectExpr("*", f"inline({points})")


def _confusion_counts_expr(threshold: Threshold) -> str:
    def sum_where(column: str, condition: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    alert_condition = is_alert(threshold)
    return struct_of(
        threshold=threshold_expr(threshold),
        true_positives=sum_where("positives", alert_condition),
        false_positives=sum_where("negatives", alert_condition),
        false_negatives=sum_where("positives", f"NOT {alert_condition}"),
        true_negatives=sum_where("negatives", f"NOT {alert_condition}"),
    )
