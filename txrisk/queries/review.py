"""Analyst review queries over the published scores."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from txrisk.models.frozen import get_frozen_threshold
from txrisk.operators import confusion, review, segments, thresholds
from txrisk.operators.ranking import rank_scores
from txrisk.operators.review import REVIEW_THRESHOLD
from txrisk.plans.dashboard import refresh_dashboard
from txrisk.queries.inputs import DEPLOYED_MODEL, raw_transactions, scored_transactions
from txrisk.sources.tables import read_optional_table, read_table
from txrisk.sources.workspace import Workspace


def dashboard_refresh(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Build all dashboard views, by default at the frozen threshold, and return summary metrics."""
    frozen_threshold = get_frozen_threshold(
        read_table(spark, data_dir, "frozen_models"), DEPLOYED_MODEL
    )
    scored_df = read_optional_table(spark, data_dir, "scored_transactions")
    workspace = Workspace.scratch(spark, "dashboard")
    return refresh_dashboard(
        scored_df, frozen_threshold if threshold is None else threshold, workspace
    )


def risk_bands(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Add the prediction, outcome and risk band to each scored transaction."""
    return review.risk_bands(scored_transactions(spark, data_dir), threshold)


def band_distribution(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the distribution of scored transactions across risk bands."""
    return review.band_distribution(scored_transactions(spark, data_dir), threshold)


def alert_queue(
    spark: SparkSession,
    data_dir: str,
    threshold: float = REVIEW_THRESHOLD,
    bands: Collection[str] = ("High",),
) -> DataFrame:
    """Return the highest-risk transactions in the given risk bands."""
    return review.alert_queue(scored_transactions(spark, data_dir), threshold, bands)


def review_pool(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Select the candidate transactions for manual review."""
    return review.review_pool(scored_transactions(spark, data_dir), threshold)


def case_lookup(
    spark: SparkSession,
    data_dir: str,
    row_ids: Collection[int] | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return case details for ``row_ids``, defaulting to the transactions in the review pool."""
    scored_df = scored_transactions(spark, data_dir)
    if row_ids is None:
        row_ids = [
            row.row_id for row in review.review_pool(scored_df, threshold).collect()
        ]
    return review.case_sheets(scored_df, row_ids, threshold)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Count the scored transactions by actual and predicted class."""
    return confusion.confusion_matrix(
        _load_confusion_counts(spark, data_dir, threshold)
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return confusion.classification_report(
        _load_confusion_counts(spark, data_dir, threshold)
    )


def review_workload(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Report the number of alerts, true positives and false negatives."""
    return confusion.review_workload(_load_confusion_counts(spark, data_dir, threshold))


def compare_thresholds(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compare metrics at the given threshold with those at the default threshold."""
    ranking = rank_scores(scored_transactions(spark, data_dir))
    return thresholds.compare_thresholds(ranking, threshold)


def workload_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true positives, false positives and false negatives across thresholds."""
    return thresholds.workload_tradeoff(scored_transactions(spark, data_dir))


def positive_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of positives by payment type and category."""
    return segments.positive_concentration(scored_transactions(spark, data_dir))


def segment_performance(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Evaluate model performance by payment type and category."""
    return segments.segment_performance(scored_transactions(spark, data_dir), threshold)


def typology_detection(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Report detection performance by money laundering typology."""
    scored_df = scored_transactions(spark, data_dir)
    raw_df = raw_transactions(spark, data_dir)
    return segments.typology_detection(scored_df, raw_df, threshold)


def _load_confusion_counts(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    return confusion.confusion_counts(scored_transactions(spark, data_dir), threshold)
