"""Final evaluation on the held-out test split. No fitting, tuning or selection happens here."""

from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import ROW_ID
from txrisk.frames import with_sql_columns
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.models.frozen import FrozenModel
from txrisk.models.scoring import score
from txrisk.operators import confusion
from txrisk.operators.features import FEATURES
from txrisk.operators.ranking import METRICS, rank_scores
from txrisk.operators.review import with_predictions
from txrisk.operators.selection import generalisation_gap
from txrisk.operators.thresholds import compare_thresholds
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.workspace import Workspace

TEST_PREDICTIONS = "test_predictions"


def evaluate_on_test(
    model: FrozenModel,
    validation_df: DataFrame,
    test_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Write the test predictions and evaluation reports, and return the test metrics.

    The validation split is scored only to measure the generalisation gap.
    """
    predictions_df = with_predictions(
        score(test_df.select(ROW_ID, *FEATURES, "true_label"), model), model.threshold
    )
    stored_df, validation_scores = run_concurrently(
        workspace.spark,
        [
            partial(workspace.write_table, TEST_PREDICTIONS, predictions_df),
            lambda: materialize(
                score(validation_df, model).select("true_label", "risk_score")
            ),
        ],
    )
    combined_df = with_sql_columns(
        stored_df.select(*validation_scores.columns), split="'test'"
    ).unionByName(with_sql_columns(validation_scores, split="'validation'"))
    ranking = rank_scores(combined_df, ["split"]).materialized()
    metrics_df = materialize(ranking.measures(model.threshold))
    test_ranking = ranking.where("split = 'test'")
    counts_df = materialize(confusion.confusion_counts(stored_df, model.threshold))

    test_metrics_df = metrics_df.where("split = 'test'").select(
        *to_aliased_columns(model_name=literal(model.name)),
        "split",
        "threshold",
        *METRICS,
        *to_aliased_columns(
            imbalance_strategy=literal(model.imbalance_strategy),
            tuned_hyperparameters=literal(model.tuned_hyperparameters),
        ),
    )
    workspace.write_reports(
        test_metrics=test_metrics_df,
        test_threshold_comparison=partial(
            compare_thresholds, test_ranking, model.threshold
        ),
        generalisation_gap=partial(generalisation_gap, metrics_df),
        test_classification_report=partial(confusion.classification_report, counts_df),
        test_confusion_matrix=partial(confusion.confusion_matrix, counts_df),
        test_outcome_counts=partial(confusion.outcome_counts, counts_df),
        test_review_workload=partial(confusion.review_workload, counts_df),
        test_pr_curve=test_ranking.pr_curve,
    )
    return test_metrics_df
