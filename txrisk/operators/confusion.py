"""Metrics and reports derived from the confusion matrix at a single threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns, expand_rows
from txrisk.functions.decisions import (
    HAS_LABEL,
    HAS_SCORE,
    OUTCOMES,
    Threshold,
    is_alert,
)
from txrisk.functions.ratios import ratio_or_zero
from txrisk.functions.sql import literal, to_aliased_columns, over

_TP = "true_positives"
_FP = "false_positives"
_FN = "false_negatives"
_TN = "true_negatives"
_CONFUSION_CELLS = {(1, 1): _TP, (0, 1): _FP, (1, 0): _FN, (0, 0): _TN}
_ROW_COUNT_EXPR = f"({_TP} + {_FP} + {_FN} + {_TN})"
_ALERT_COUNT_EXPR = f"({_TP} + {_FP})"

ALERTS_PER_10K = ratio_or_zero(_ALERT_COUNT_EXPR, _ROW_COUNT_EXPR, 10_000, 2)


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1_score": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


QUALITY_METRICS = {
    "accuracy": ratio_or_zero(f"{_TP} + {_TN}", _ROW_COUNT_EXPR),
    **_class_metric_exprs(_TP, _FP, _FN),
}
VOLUME_METRICS = {
    **{count_col: count_col for count_col in _CONFUSION_CELLS.values()},
    "positives_in_split": f"{_TP} + {_FN}",
    "predicted_positive_alerts": _ALERT_COUNT_EXPR,
    "alert_rate_percent": ratio_or_zero(_ALERT_COUNT_EXPR, _ROW_COUNT_EXPR, 100, 6),
}


def filter_evaluable(scored_df: DataFrame) -> DataFrame:
    """Keep the rows that have both a label and a valid score."""
    return scored_df.where(f"{HAS_LABEL} AND {HAS_SCORE}")


def confusion_counts(
    scored_df: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives, as input to the reports in this module."""
    count_exprs = {
        name: f"count_if(true_label = {actual} AND int({is_alert(threshold)}) = {predicted})"
        for (actual, predicted), name in _CONFUSION_CELLS.items()
    }
    return (
        filter_evaluable(scored_df).groupBy(*by).agg(*to_aliased_columns(**count_exprs))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the four confusion counts into rows, ranked by frequency."""
    row_exprs = (
        {
            "true_label": f"tinyint({actual})",
            "predicted_label": str(predicted),
            "outcome": literal(OUTCOMES[actual, predicted]),
            "row_count": count_col,
        }
        for (actual, predicted), count_col in _CONFUSION_CELLS.items()
    )
    return with_sql_columns(
        expand_rows(counts, row_exprs, by),
        frequency_rank=f"row_number() {over(by, 'row_count DESC, outcome')}",
    )


def outcome_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the outcomes with a non-zero count, ranked by frequency."""
    nonzero_df = confusion_matrix(counts, by).where("row_count > 0")
    return nonzero_df.select(*by, "outcome", "row_count", "frequency_rank")


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    normal_metrics = _class_metric_exprs(_TN, _FN, _FP)
    laundering_metrics = _class_metric_exprs(_TP, _FP, _FN)
    negatives = f"({_TN} + {_FP})"
    positives = f"({_TP} + {_FN})"
    accuracy = QUALITY_METRICS["accuracy"]
    macro_avg = {
        name: f"({normal_metrics[name]} + {laundering_metrics[name]}) / 2"
        for name in normal_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            f"{normal_metrics[name]} * {negatives} + {laundering_metrics[name]} * {positives}",
            _ROW_COUNT_EXPR,
        )
        for name in normal_metrics
    }
    report_rows = (
        ("Normal (0)", normal_metrics, negatives),
        ("Laundering (1)", laundering_metrics, positives),
        ("accuracy", dict.fromkeys(normal_metrics, accuracy), accuracy),
        ("macro avg", macro_avg, _ROW_COUNT_EXPR),
        ("weighted avg", weighted_avg, _ROW_COUNT_EXPR),
    )
    row_exprs = (
        {"class_name": literal(name), **metrics, "support": f"double({support})"}
        for name, metrics, support in report_rows
    )
    return expand_rows(counts, row_exprs, by)


def review_workload(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise analyst workload: alert volume, true and false positives, and missed cases."""
    return counts.select(
        *by,
        *to_aliased_columns(
            transactions=_ROW_COUNT_EXPR,
            actual_laundering_cases=f"{_TP} + {_FN}",
            alerts_raised=_ALERT_COUNT_EXPR,
            alert_rate_percent=ratio_or_zero(
                _ALERT_COUNT_EXPR, _ROW_COUNT_EXPR, 100, 4
            ),
            alerts_per_10k_transactions=ALERTS_PER_10K,
            true_positives_confirmed=_TP,
            false_positives_to_review=_FP,
            missed_cases_false_negatives=_FN,
            precision_of_alert_queue=ratio_or_zero(_TP, _ALERT_COUNT_EXPR, decimals=6),
        ),
    )
