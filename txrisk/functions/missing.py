"""Expressions for handling missing and non-finite numbers.

Spark orders NaN above every other number, so it satisfies predicates such as ``x > 0`` unless it
is converted to null first.
"""


def null_if_nan(value: str) -> str:
    """Replace NaN with null, preserving infinite values."""
    return f"nanvl({value}, NULL)"


def null_if_non_finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"
