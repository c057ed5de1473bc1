"""Model comparison and selection. Inputs have one row per model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns, expand_rows
from txrisk.functions.sql import literal, to_aliased_columns, over

BENCHMARK_MODEL = "Majority_Class_Benchmark"

# Metrics equal to this many decimals are tied; smaller differences are floating-point noise.
RANK_DECIMALS = 9
GAP_TOLERANCE = 0.05

# Metrics compared between validation and test, keyed by their display names in the report.
_GAP_METRICS = {
    "Precision": "precision",
    "Recall": "recall",
    "F1-score": "f1_score",
    "PR-AUC": "pr_auc_average_precision",
}


def model_leaderboard(measures: DataFrame) -> DataFrame:
    """Rank models by average precision and by F1; tied models share the better rank."""
    return with_sql_columns(
        measures.drop("threshold"),
        rank_by_pr_auc=_rank_expr("pr_auc_average_precision"),
        rank_by_f1=_rank_expr("f1_score"),
    )


def rank_candidates(
    best_thresholds_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Rank the candidates at their best thresholds and mark exactly one as ``selected``.

    The highest average precision is selected. Ties are broken by higher F1, then fewer alerts,
    then training order.
    """
    ranked_df = with_sql_columns(
        best_thresholds_df.join(candidates_df, "model_name"),
        rank_pr_auc=_rank_expr("pr_auc_average_precision"),
        rank_f1=_rank_expr("f1_score"),
        rank_alerts=f"rank() {over(order='predicted_positive_alerts')}",
    )
    selection_window = over(order="rank_pr_auc, rank_f1, rank_alerts, candidate_order")
    return ranked_df.selectExpr(
        "model_name",
        "imbalance_strategy",
        "threshold AS optimised_threshold",
        "precision",
        "recall",
        "f1_score",
        "pr_auc_average_precision",
        "roc_auc",
        "true_positives",
        "false_positives",
        "false_negatives",
        "predicted_positive_alerts",
        "rank_pr_auc",
        "rank_f1",
        "rank_alerts",
        f"row_number() {selection_window} = 1 AS selected",
    )


def selection_record(ranked_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the selected candidate's hyperparameters, threshold and validation metrics."""
    params_df = candidates_df.select("model_name", "best_params")
    return (
        ranked_df.where("selected")
        .join(params_df, "model_name", "left")
        .select(
            *to_aliased_columns(
                selected_model="model_name",
                imbalance_strategy="imbalance_strategy",
                tuned_hyperparameters="coalesce(best_params, '{}')",
                selected_threshold="optimised_threshold",
                validation_precision="precision",
                validation_recall="recall",
                validation_f1="f1_score",
                validation_pr_auc="pr_auc_average_precision",
                validation_false_positives="false_positives",
                validation_false_negatives="false_negatives",
                test_set_used="FALSE",
            )
        )
    )


def generalisation_gap(
    measures: DataFrame, by: Sequence[str] = (), tolerance: float = GAP_TOLERANCE
) -> DataFrame:
    """Compare validation and test metrics, given per ``split``; a missing split defaults to 0."""
    pivoted_df = measures.groupBy(*by).agg(
        *to_aliased_columns(
            **{
                f"{split}_{column}": f"coalesce(max({column}) FILTER (WHERE split = '{split}'), 0D)"
                for split in ("validation", "test")
                for column in _GAP_METRICS.values()
            }
        )
    )
    row_exprs = (
        {
            "metric": literal(metric),
            "validation_value": f"validation_{column}",
            "test_value": f"test_{column}",
            "difference": f"round(test_{column} - validation_{column}, 6)",
        }
        for metric, column in _GAP_METRICS.items()
    )
    return with_sql_columns(
        expand_rows(pivoted_df, row_exprs, by),
        consistent=f"abs(difference) < {literal(tolerance)}",
    )


def _rank_expr(metric: str) -> str:
    return f"rank() {over(order=f'round({metric}, {RANK_DECIMALS}) DESC')}"
