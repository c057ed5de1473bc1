"""Model comparison and selection based on validation scores."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.decisions import DEFAULT_THRESHOLD
from txrisk.operators import approximate, selection, thresholds
from txrisk.operators.ranking import Ranking, rank_scores
from txrisk.plans.select import rank_candidate_scores, record_selection, select_model
from txrisk.plans.train import with_risk_score_column
from txrisk.queries.inputs import validation_scores
from txrisk.sources.tables import read_table
from txrisk.sources.workspace import Workspace


def model_leaderboard(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate all models at one threshold and rank them by average precision and F1."""
    return selection.model_leaderboard(
        _rank_validation_scores(spark, data_dir).measures(threshold)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact average precision and ROC AUC, both threshold-independent."""
    return _rank_validation_scores(spark, data_dir).areas()


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision and ROC AUC from a histogram of its scores."""
    return approximate.approx_ranking_quality(
        with_risk_score_column(validation_scores(spark, data_dir))
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve."""
    return _rank_validation_scores(spark, data_dir).pr_curve()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve with redundant points removed."""
    return _rank_validation_scores(spark, data_dir).roc_curve()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every candidate at the 99 thresholds from 0.01 to 0.99."""
    return thresholds.threshold_sweep(
        rank_candidate_scores(validation_scores(spark, data_dir))
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's metrics and alert volume at the threshold that maximises F1."""
    return thresholds.best_thresholds(threshold_sweep(spark, data_dir), ["model_name"])


def select_model_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's best threshold, rank the candidates and record the best model."""
    candidates_df = read_table(spark, data_dir, "candidate_models")
    workspace = Workspace.scratch(spark, "selection")
    return select_model(validation_scores(spark, data_dir), candidates_df, workspace)


def selection_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the selected model with its threshold, validation metrics and hyperparameters."""
    candidates_df = read_table(spark, data_dir, "candidate_models")
    workspace = Workspace.scratch(spark, "selection")
    return record_selection(
        validation_scores(spark, data_dir), candidates_df, workspace
    )


def _rank_validation_scores(spark: SparkSession, data_dir: str) -> Ranking:
    return rank_scores(
        with_risk_score_column(validation_scores(spark, data_dir)), ["model_name"]
    )
