"""Top reason codes for individual scores.

A reason is a source column with the signed sum of its encoded features' SHAP values. Reasons are
selected from a per-row array, so explaining any number of rows requires no shuffle.
"""

from pyspark.sql import DataFrame

from txrisk.columns import ROW_ID
from txrisk.explain.attributions import Explainer
from txrisk.frames import with_sql_columns
from txrisk.functions.decisions import OUTCOMES, is_alert, outcome
from txrisk.functions.sql import array_of, literal, to_aliased_columns, over, struct_of
from txrisk.models.scoring import score
from txrisk.operators.features import feature_value_exprs
from txrisk.operators.review import get_top_scores
from txrisk.runtime import materialize

DEFAULT_NUM_REASONS = 5
CASES_PER_OUTCOME = 5
NUM_EXAMPLE_CASES = 3

_DIRECTION_SQL = "IF(reason.contribution > 0, 'Increases risk', 'Decreases risk')"


def explain_alerts(
    scored_df: DataFrame, explainer: Explainer, num_reasons: int = DEFAULT_NUM_REASONS
) -> DataFrame:
    """Return the top reasons for each alert; see :func:`explain_rows`."""
    alerts_df = scored_df.where(is_alert(explainer.model.threshold))
    return explain_rows(alerts_df, explainer, num_reasons).drop(
        "observed_number", "observed_text"
    )


def explain_rows(
    scored_df: DataFrame, explainer: Explainer, num_reasons: int = DEFAULT_NUM_REASONS
) -> DataFrame:
    """Return each row's top reasons by magnitude, ordered from most negative to most positive.

    The contributions, ``base_value`` and ``other_contribution`` sum to the model's output. Each
    reason includes the row's observed value for that feature.
    """
    signed_reason_expr = "named_struct('contribution', item.contribution, 'feature_group', item.feature_group)"
    other_reasons_expr = f"slice(reasons, {num_reasons + 1}, size(reasons))"
    summary_df = _with_reasons(scored_df, explainer).select(
        ROW_ID,
        "risk_score",
        *explainer.model.encoding.groups,
        *to_aliased_columns(
            shown=f"sort_array(transform(slice(reasons, 1, {num_reasons}), item -> {signed_reason_expr}))",
            other=f"aggregate({other_reasons_expr}, 0D, (total, item) -> total + item.contribution)",
        ),
    )
    return summary_df.selectExpr(
        "*", "posexplode_outer(shown) AS (place, reason)"
    ).select(
        ROW_ID,
        "reason.feature_group",
        "risk_score",
        *to_aliased_columns(
            shap_contribution="reason.contribution",
            direction=_DIRECTION_SQL,
            display_order="place + 1",
            base_value=literal(explainer.base_value),
            other_contribution="other",
            **_observed_value_exprs(explainer),
        ),
    )


def local_explanations(
    scored_df: DataFrame,
    explainer: Explainer,
    cases_per_outcome: int = CASES_PER_OUTCOME,
    num_reasons: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Explain the highest-scoring true positives, false positives and false negatives."""
    outcomes_df = with_sql_columns(
        scored_df, case_type=outcome(explainer.model.threshold)
    )
    ranked_df = with_sql_columns(
        outcomes_df.where(f"case_type <> {literal(OUTCOMES[0, 0])}"),
        case_rank=f"row_number() {over(['case_type'], f'risk_score DESC, {ROW_ID}')}",
    )
    # Spark pushes this limit down to each input task, so no outcome group is shuffled in full.
    top_cases_df = _with_reasons(
        ranked_df.where(f"case_rank <= {cases_per_outcome}"), explainer
    )
    top_reasons_expr = (
        f"posexplode(slice(reasons, 1, {num_reasons})) AS (place, reason)"
    )
    return top_cases_df.selectExpr("*", top_reasons_expr).select(
        "case_type",
        "case_rank",
        ROW_ID,
        *to_aliased_columns(
            risk_score="round(risk_score, 6)",
            base_value=f"round({literal(explainer.base_value)}, 6)",
            reason_rank="place + 1",
            feature_group="reason.feature_group",
            shap_contribution="round(reason.contribution, 6)",
            direction=_DIRECTION_SQL,
            **_observed_value_exprs(explainer),
        ),
    )


def case_explanation(
    df: DataFrame, explainer: Explainer, row_id: int | None = None
) -> DataFrame:
    """Explain a single row, whether or not it is an alert. Defaults to the highest-scoring row.

    If ``row_id`` is not in ``df``, fall back to a few top-scoring rows and set ``is_example``.
    """
    model, is_example = explainer.model, False
    if row_id is None:
        selected_df = get_top_scores(score(df, model), 1, "case_rank")
    else:
        matched_df = materialize(df.where(f"{ROW_ID} = {literal(row_id)}"))
        is_example = matched_df.isEmpty()
        selected_df = get_top_scores(
            score(df if is_example else matched_df, model),
            NUM_EXAMPLE_CASES,
            "case_rank",
        )
    explained_df = with_sql_columns(
        explain_rows(materialize(selected_df), explainer),
        is_example=literal(is_example),
    )
    return explained_df.sortWithinPartitions(ROW_ID, "display_order")


def _observed_value_exprs(explainer: Explainer) -> dict[str, str]:
    """Return SQL expressions for the observed value of the ``reason`` feature, as number and text."""

    def build_case_expr(format_index: int) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(group)} THEN {feature_value_exprs(group)[format_index]}"
            for group in explainer.model.encoding.groups
        )
        return f"CASE reason.feature_group {when_clauses} END"

    return {"observed_number": build_case_expr(0), "observed_text": build_case_expr(1)}


def _with_reasons(df: DataFrame, explainer: Explainer) -> DataFrame:
    """Add a ``reasons`` array sorted by descending absolute contribution, with ties broken by name."""
    groups = explainer.model.encoding.groups
    sum_exprs = [
        " + ".join(f"shap_values[{position}]" for position in positions)
        for positions in groups.values()
    ]
    group_values_df = with_sql_columns(
        explainer.with_values(df), group_values=array_of(sum_exprs)
    )
    reasons_expr = array_of(
        struct_of(
            weakness=f"-abs(group_values[{index}])",
            feature_group=literal(group),
            contribution=f"group_values[{index}]",
        )
        for index, group in enumerate(groups)
    )
    return with_sql_columns(group_values_df, reasons=f"sort_array({reasons_expr})")
