"""Threshold-based classification of scores into alerts, outcomes and risk bands.

The expressions read the ``risk_score`` and ``true_label`` columns of a scored table. A threshold
is either a number or the name of a column holding per-model thresholds.
"""

from txrisk.functions.sql import literal, quote_identifier

Threshold = float | str

DEFAULT_THRESHOLD = 0.5
RISK_BANDS = ("Low", "Medium", "High")

HAS_SCORE = "risk_score >= 0 AND risk_score <= 1"
HAS_LABEL = "true_label IN (0, 1)"

# Confusion matrix outcomes, keyed by (true label, predicted label).
OUTCOMES = {
    (1, 1): "True positive",
    (0, 1): "False positive",
    (1, 0): "False negative",
    (0, 0): "True negative",
}


def threshold_expr(threshold: Threshold) -> str:
    """Return the threshold as a SQL expression."""
    return (
        quote_identifier(threshold)
        if isinstance(threshold, str)
        else literal(float(threshold))
    )


def is_alert(threshold: Threshold) -> str:
    """Return whether the score is at or above the threshold."""
    return f"(risk_score >= {threshold_expr(threshold)})"


def predicted_label(threshold: Threshold) -> str:
    """Return 1 for an alert and 0 otherwise, or null if the score is null."""
    return f"int({is_alert(threshold)})"


def outcome(threshold: Threshold) -> str:
    """Return the confusion matrix outcome, or null if the score or label is missing."""
    cases = " ".join(
        f"WHEN true_label = {actual} AND {predicted_label(threshold)} = {predicted} THEN '{name}'"
        for (actual, predicted), name in OUTCOMES.items()
    )
    return f"CASE {cases} END"


def queue_band(threshold: Threshold) -> str:
    """Return the risk band for the alert queue; boundary scores fall in the lower band."""
    return _risk_band_expr(threshold, ">")


def case_band(threshold: Threshold) -> str:
    """Return the risk band for a case sheet; boundary scores fall in the higher band."""
    return _risk_band_expr(threshold, ">=")


def _risk_band_expr(threshold: Threshold, comparison_op: str) -> str:
    cutoff = threshold_expr(threshold)
    return f"""CASE WHEN risk_score {comparison_op} {cutoff} THEN 'High'
                    WHEN risk_score {comparison_op} {cutoff} / 2 THEN 'Medium'
                    WHEN risk_score IS NOT NULL THEN 'Low' END"""
