"""Distribution of positives and model performance by segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.columns import CATEGORICAL_FEATURES, MISSING_LEVEL, ROW_ID
from txrisk.frames import with_sql_columns, unpivot_columns
from txrisk.functions.decisions import HAS_SCORE, is_alert
from txrisk.functions.ratios import percent, ratio
from txrisk.functions.sql import to_aliased_columns, over
from txrisk.operators.ranking import METRICS, rank_scores
from txrisk.operators.review import REVIEW_THRESHOLD

TOP_CATEGORIES = 12


def positive_concentration(
    scored: DataFrame, top_categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Rank all payment types and the top categories by their number of positives."""
    positive_count = "count_if(true_label = 1)"
    levels_df = (
        unpivot_columns(
            scored.where(HAS_SCORE), CATEGORICAL_FEATURES, "level_text", ["true_label"]
        )
        .where("level_text IS NOT NULL")
        .groupBy("column_name", "level_text")
        .agg(
            *to_aliased_columns(
                total="count(*)",
                positives=positive_count,
                positive_rate_percent=percent(positive_count, "count(*)"),
            )
        )
    )
    # The window runs over aggregated data, with one row per level.
    rank_expr = f"row_number() {over(['column_name'], 'positives DESC, level_text')}"
    return with_sql_columns(levels_df, level_rank=rank_expr).where(
        f"column_name <> 'category' OR level_rank <= {top_categories}"
    )


def segment_performance(
    scored: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute evaluation metrics for every level of each column in a single job."""
    segment_keys = ["column_name", "level_text"]
    unpivoted_df = unpivot_columns(
        scored, columns, "level_text", keep=["true_label", "risk_score"]
    )
    metrics_df = rank_scores(
        unpivoted_df.fillna({"level_text": MISSING_LEVEL}), segment_keys
    ).measures(threshold)
    row_count = "positives_in_split + false_positives + true_negatives"
    return metrics_df.select(
        *segment_keys, *to_aliased_columns(row_count=row_count), *METRICS
    )


def typology_detection(
    scored: DataFrame, raw: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Count the detected and missed cases and compute recall for each laundering typology."""
    positives_df = scored.where(f"true_label = 1 AND {HAS_SCORE}").select(
        ROW_ID, "risk_score"
    )
    detected_count = f"count_if({is_alert(threshold)})"
    return (
        positives_df.join(raw.select(ROW_ID, "laundering_typology"), ROW_ID, "left")
        .fillna({"laundering_typology": "unknown"})
        .groupBy("laundering_typology")
        .agg(
            *to_aliased_columns(
                cases="count(*)",
                caught=detected_count,
                missed=f"count(*) - {detected_count}",
                recall=ratio(detected_count, "count(*)"),
                mean_risk_score="avg(risk_score)",
            )
        )
    )
