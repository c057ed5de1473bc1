"""Safe division expressions that tolerate a zero denominator."""


def ratio(
    numerator: str, denominator: str, scale: int = 1, decimals: int | None = None
) -> str:
    """Return ``scale * numerator / denominator``, or null if the denominator is zero.

    Rounding is half-up. Scaling is applied before the single division so exact ties stay exact.
    """
    value = f"try_divide({scale}D * ({numerator}), {denominator})"
    return value if decimals is None else f"round({value}, {decimals})"


def percent(numerator: str, denominator: str, decimals: int | None = None) -> str:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return ratio(numerator, denominator, 100, decimals)


def ratio_or_zero(
    numerator: str, denominator: str, scale: int = 1, decimals: int | None = None
) -> str:
    """Return :func:`ratio`, defaulting to zero if the denominator is zero or an input is null."""
    return f"coalesce({ratio(numerator, denominator, scale, decimals)}, 0D)"
