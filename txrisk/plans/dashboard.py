"""Build the analyst dashboard tables from published scores, without running a model."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import SCORED_SCHEMA
from txrisk.errors import OptionError
from txrisk.frames import create_local_df
from txrisk.operators import review
from txrisk.operators.ranking import rank_scores
from txrisk.operators.segments import positive_concentration
from txrisk.operators.thresholds import workload_tradeoff
from txrisk.plans.evaluate import TEST_PREDICTIONS
from txrisk.plans.select import FrozenRecord
from txrisk.sources.tables import read_optional_table
from txrisk.sources.workspace import Workspace

LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0.01, 0.99

SUMMARY_METRICS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
    "precision",
    "recall",
    "f1_score",
    "pr_auc_average_precision",
    "roc_auc",
)


def refresh_dashboard(
    scored_df: DataFrame | None,
    threshold: float,
    workspace: Workspace,
    bands: Collection[str] = ("High",),
) -> DataFrame:
    """Overwrite every dashboard view at the given threshold and return the summary metrics.

    The alert queue is filtered to ``bands``. If ``scored_df`` is None, the views are written empty.
    """
    if not LOWEST_THRESHOLD <= threshold <= HIGHEST_THRESHOLD:
        raise OptionError(
            f"The threshold must lie from {LOWEST_THRESHOLD} to {HIGHEST_THRESHOLD}."
        )
    review.validate_bands(bands)
    df = (
        create_local_df(workspace.spark, [], SCORED_SCHEMA)
        if scored_df is None
        else scored_df
    )
    ranking = rank_scores(df).materialized()

    def build_summary() -> DataFrame:
        volume_df = review.alert_volume(df, threshold)
        return review.unpivot_metrics(volume_df, volume_df.columns).unionByName(
            review.unpivot_metrics(ranking.measures(threshold), SUMMARY_METRICS)
        )

    views = {
        "alert_queue": partial(review.alert_queue, df, threshold, bands),
        "band_distribution": partial(review.band_distribution, df, threshold),
        "review_pool": partial(review.review_pool, df, threshold),
        "workload_tradeoff": partial(workload_tradeoff, df),
        "positive_concentration": partial(positive_concentration, df),
        "pr_curve": ranking.pr_curve,
    }
    if scored_df is None:
        views = {name: build_view().limit(0) for name, build_view in views.items()}
    return workspace.write_reports(dashboard_headline=build_summary, **views)[
        "dashboard_headline"
    ]


def refresh_run_dashboard(
    workspace: Workspace,
    threshold: float | None = None,
    bands: Collection[str] = ("High",),
) -> DataFrame:
    """Refresh the dashboard from a run's test predictions, by default at its frozen threshold."""
    frozen_threshold = FrozenRecord.read(workspace).selected_threshold
    scored_df = read_optional_table(
        workspace.spark, workspace.table_folder, TEST_PREDICTIONS
    )
    return refresh_dashboard(
        scored_df,
        frozen_threshold if threshold is None else threshold,
        workspace,
        bands,
    )
