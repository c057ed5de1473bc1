"""Queries for scoring, evaluation and calibration with the frozen models."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import ROW_ID
from txrisk.models.frozen import ModelTables
from txrisk.models.scoring import score_all
from txrisk.operators import selection
from txrisk.operators.features import engineer_features
from txrisk.operators.ranking import rank_costly_scores
from txrisk.plans.calibrate import calibrate
from txrisk.plans.evaluate import evaluate_on_test
from txrisk.plans.score import SCORE_DECIMALS, publish_scores, rescore, score_dataset
from txrisk.queries.inputs import (
    DEPLOYED_MODEL,
    frozen_model,
    filter_split,
    raw_transactions,
    scored_transactions,
    load_split_features,
    load_split_inputs,
)
from txrisk.runtime import materialize
from txrisk.sources.workspace import Workspace


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with each frozen model and add alert flags and outcomes."""
    models = ModelTables.read(spark, data_dir).load_all()
    workspace = Workspace.scratch(spark, "scores")
    return score_dataset(raw_transactions(spark, data_dir), models, workspace)


def rescore_upsert(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Rescore the test split and upsert the results into the published scores."""
    model = frozen_model(spark, data_dir, model_name)
    workspace = Workspace.scratch(spark, "rescore")
    publish_scores(scored_transactions(spark, data_dir), workspace)
    return rescore(
        engineer_features(load_split_inputs(spark, data_dir, "test")), model, workspace
    )


def final_test_evaluation(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Evaluate a frozen model once on the test split, using its frozen threshold."""
    model = frozen_model(spark, data_dir, model_name)
    features_df = load_split_features(spark, data_dir, "validation", "test")
    workspace = Workspace.scratch(spark, "final-test")
    return evaluate_on_test(
        model,
        filter_split(features_df, "validation"),
        filter_split(features_df, "test"),
        workspace,
    )


def generalisation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each frozen model's validation and test metrics to detect overfitting."""
    model_tables = ModelTables.read(spark, data_dir)
    features_df = engineer_features(
        load_split_inputs(spark, data_dir, "validation", "test")
    )
    scored_df = score_all(features_df, model_tables.load_all()).withColumnRenamed(
        "threshold", "own_threshold"
    )
    ranking = rank_costly_scores(scored_df, ["model_name", "own_threshold", "split"])
    # Left join so that every model appears in the output, even when both splits are empty.
    metrics_df = model_tables.frozen_models.select("model_name").join(
        ranking.measures("own_threshold"), "model_name", "left"
    )
    return selection.generalisation_gap(metrics_df, ["model_name"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each frozen model's test scores to probabilities, fitting on validation data."""
    features_df = engineer_features(
        load_split_inputs(spark, data_dir, "validation", "test")
    )
    scored_df = score_all(features_df, ModelTables.read(spark, data_dir).load_all())
    rounded_score_expr = f"round(risk_score, {SCORE_DECIMALS}) AS risk_score"
    scored_df = materialize(
        scored_df.selectExpr(
            "model_name", ROW_ID, "true_label", rounded_score_expr, "split"
        )
    )
    workspace = Workspace.scratch(spark, "calibration")
    return calibrate(
        filter_split(scored_df, "validation"),
        filter_split(scored_df, "test"),
        workspace,
    )
