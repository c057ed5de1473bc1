"""Analyst review views of scored transactions: risk bands, alert queues and case details.

All top-N queries break ties by ``row_id``, so their results are deterministic.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.columns import ROW_ID
from txrisk.errors import OptionError
from txrisk.frames import aggregate_rows, with_sql_columns, expand_rows
from txrisk.functions.decisions import (
    RISK_BANDS,
    HAS_SCORE,
    case_band,
    is_alert,
    outcome,
    predicted_label,
    queue_band,
)
from txrisk.functions.ratios import percent, ratio
from txrisk.functions.sql import literal, to_aliased_columns, over, quote_identifier
from txrisk.operators.features import FEATURES, engineer_features, feature_value_exprs

REVIEW_THRESHOLD = 0.99
QUEUE_SIZE = 300
POOL_SIZE = 100

_QUEUE_DETAIL_COLUMNS = (
    "type",
    "category",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "hour",
)


def with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``predicted_label`` and ``outcome`` columns for the given threshold."""
    return with_sql_columns(
        scored, predicted_label=predicted_label(threshold), outcome=outcome(threshold)
    )


def risk_bands(scored: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return each row's prediction, outcome and risk bands, all null where scoring failed."""
    cleaned_df = with_sql_columns(
        scored, risk_score=f"IF({HAS_SCORE}, risk_score, NULL)"
    )
    return with_predictions(cleaned_df, threshold).select(
        ROW_ID,
        "risk_score",
        "predicted_label",
        "outcome",
        *to_aliased_columns(
            risk_band=queue_band(threshold), case_band=case_band(threshold)
        ),
    )


def band_distribution(
    scored: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Count the rows in each of the three risk bands, including empty bands."""
    row_exprs = (
        {
            "risk_band": literal(band),
            "row_count": f"count_if(risk_band = '{band}')",
            "percent_of_rows": percent(f"count_if(risk_band = '{band}')", "count(*)"),
        }
        for band in RISK_BANDS
    )
    return aggregate_rows(_with_queue_band(scored, threshold), row_exprs)


def alert_volume(scored: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return one row with the scored transaction count and the High alert count and rate."""
    high_count = "count_if(risk_band = 'High')"
    return _with_queue_band(scored, threshold).agg(
        *to_aliased_columns(
            threshold=literal(float(threshold)),
            transactions_scored="count(*)",
            high_alerts=high_count,
            high_alert_percent=percent(high_count, "count(*)"),
            high_alerts_per_10k=ratio(high_count, "count(*)", 10_000),
        )
    )


def get_top_scores(scored: DataFrame, size: int, rank_column: str) -> DataFrame:
    """Return the top ``size`` rows by score, with a 1-based ``rank_column`` as the first column."""
    top_df = scored.orderBy(F.desc("risk_score"), ROW_ID).limit(size)
    return top_df.selectExpr(
        f"row_number() {over(order=f'risk_score DESC, {ROW_ID}')} AS {rank_column}", "*"
    )


def validate_bands(bands: Collection[str]) -> None:
    """Raise ``OptionError`` if ``bands`` is empty or contains an unknown risk band."""
    if not bands or not set(bands) <= set(RISK_BANDS):
        raise OptionError(f"Choose one or more of the bands {', '.join(RISK_BANDS)}.")


def alert_queue(
    scored: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    bands: Collection[str] = ("High",),
    size: int = QUEUE_SIZE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the top-scoring rows in the given bands, with the details needed for triage."""
    validate_bands(bands)
    # Unlike a filter on the band name, a score predicate is pushed down to the Parquet scan.
    lower_bounds = dict(
        zip(RISK_BANDS, (0.0, threshold / 2, float(threshold)), strict=True)
    )
    prefiltered_df = scored.where(
        f"risk_score >= {literal(min(lower_bounds[band] for band in bands))}"
    )
    queue_df = (
        with_predictions(_with_queue_band(prefiltered_df, threshold), threshold)
        .where(F.col("risk_band").isin(*bands))
        .select(
            ROW_ID, *keep, "risk_score", "risk_band", "outcome", *_QUEUE_DETAIL_COLUMNS
        )
    )
    return get_top_scores(queue_df, size, "queue_rank")


def review_pool(
    scored: DataFrame, threshold: float = REVIEW_THRESHOLD, size: int = POOL_SIZE
) -> DataFrame:
    """Return the top-scoring High rows, falling back to the top rows overall if none is High."""
    top_df = get_top_scores(
        scored.where(HAS_SCORE).select(ROW_ID, "risk_score"), size, "pool_rank"
    )
    is_high = f"{queue_band(threshold)} = 'High'"
    pool_df = with_sql_columns(top_df, is_fallback=f"NOT bool_or({is_high}) {over()}")
    return pool_df.where(f"is_fallback OR {is_high}")


def case_sheets(
    scored: DataFrame, row_ids: Collection[int], threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Unpivot each requested case into one row per model feature, with its score and outcome."""
    id_filter = (
        f"{ROW_ID} IN ({', '.join(map(literal, row_ids))})" if row_ids else "FALSE"
    )
    decision_exprs = {
        "case_band": case_band(threshold),
        "above_threshold": is_alert(threshold),
        "outcome": outcome(threshold),
    }
    cases_df = with_sql_columns(
        engineer_features(scored.where(f"{id_filter} AND {HAS_SCORE}")),
        **decision_exprs,
    )

    def build_feature_row(feature: str) -> dict[str, str]:
        number_expr, text_expr = feature_value_exprs(feature)
        return {
            "attribute": literal(feature),
            "number_value": number_expr,
            "text_value": text_expr,
        }

    details_df = expand_rows(
        cases_df,
        map(build_feature_row, FEATURES),
        keep=[ROW_ID, "risk_score", *decision_exprs],
    )
    return details_df.select(
        ROW_ID, "attribute", "number_value", "text_value", "risk_score", *decision_exprs
    )


def unpivot_metrics(metrics_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns of a single-row DataFrame into ``metric`` and ``value`` rows."""
    return expand_rows(
        metrics_df,
        (
            {"metric": literal(name), "value": f"double({quote_identifier(name)})"}
            for name in metrics
        ),
    )


def _with_queue_band(scored: DataFrame, threshold: float) -> DataFrame:
    return with_sql_columns(scored.where(HAS_SCORE), risk_band=queue_band(threshold))
