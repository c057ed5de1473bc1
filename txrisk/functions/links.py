"""Expressions for summing model terms and converting log-odds to probabilities."""

from collections.abc import Sequence

from txrisk.functions.sql import literal


def total(terms: Sequence[str]) -> str:
    """Sum terms as a balanced binary tree to keep the expression depth logarithmic."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def sigmoid(terms: str, intercept: float) -> str:
    """Convert the log-odds ``terms + intercept`` to a probability."""
    return f"1D / (1D + exp(-({terms} + {literal(intercept)})))"
