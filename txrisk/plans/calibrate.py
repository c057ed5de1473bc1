"""Calibrate risk scores into probabilities with isotonic regression."""

import uuid
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.frames import collect_bounded, with_sql_columns, union_all
from txrisk.functions.sql import to_aliased_columns
from txrisk.models.frozen import MAX_MODELS
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.workspace import Workspace

CALIBRATIONS = "calibrations"
CALIBRATION_ERRORS = "calibration_errors"
CALIBRATED_COLUMN = "calibrated_probability"


def fit_calibrations(validation_df: DataFrame, workspace: Workspace) -> None:
    """Fit and save an isotonic regression of ``true_label`` on ``risk_score`` per ``model_name``.

    Rows are aggregated by score first, so a very frequent score becomes a single weighted point.
    """
    points_df = materialize(
        validation_df.groupBy("model_name", "risk_score").agg(
            *to_aliased_columns(label="avg(true_label)", weight="count(*)")
        )
    )
    model_names = collect_bounded(
        points_df.select("model_name").distinct(), MAX_MODELS, "models"
    )[0].to_pylist()

    def fit_and_save(name: str) -> tuple[str, str]:
        path = f"models/calibration-{uuid.uuid4().hex}"
        estimator = IsotonicRegression(featuresCol="risk_score", weightCol="weight")
        estimator.fit(points_df.where(F.col("model_name") == name)).save(
            workspace.path(path)
        )
        return name, path

    paths = run_concurrently(
        workspace.spark, (partial(fit_and_save, name) for name in model_names)
    )
    workspace.write_record(CALIBRATIONS, dict(paths))


def apply_calibrations(scored_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``calibrated_probability`` to valid scores; it is null for a model without a calibration.

    Values are linearly interpolated between the fitted scores and clamped outside their range.
    """
    paths = workspace.read_record(CALIBRATIONS)

    def calibrate_model(name: str) -> DataFrame:
        calibration = IsotonicRegressionModel.load(workspace.path(paths[name]))
        return calibration.setPredictionCol(CALIBRATED_COLUMN).transform(
            scored_df.where(F.col("model_name") == name)
        )

    uncalibrated_df = with_sql_columns(
        scored_df.where(~F.col("model_name").isin(*paths)),
        **{CALIBRATED_COLUMN: "double(NULL)"},
    )
    return union_all(
        [
            uncalibrated_df,
            *run_concurrently(
                workspace.spark, (partial(calibrate_model, name) for name in paths)
            ),
        ]
    )


def calibrate(
    validation_df: DataFrame, test_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Fit on validation scores, calibrate test scores and report Brier scores before and after."""
    fit_calibrations(validation_df, workspace)
    calibrated_df = workspace.write_table(
        "calibrated_scores", apply_calibrations(test_df, workspace)
    )
    error_aggs = to_aliased_columns(
        row_count="count(*)",
        squared_error_before="avg(pow(risk_score - true_label, 2))",
        squared_error_after=f"avg(pow({CALIBRATED_COLUMN} - true_label, 2))",
    )
    workspace.write_report(
        CALIBRATION_ERRORS, calibrated_df.groupBy("model_name").agg(*error_aggs)
    )
    return calibrated_df
