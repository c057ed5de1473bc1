"""Helpers for safely building Spark SQL expressions from identifiers and values."""

import math
import re
from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:/(){}-]*")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool) -> str:
    """Return an exact string, bigint, double or boolean literal.

    Strings with special characters are hex-encoded, so the parser never applies unescaping or
    variable substitution to values taken from the data.
    """
    if isinstance(value, str):
        if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, Integral):
        return f"({int(value)}L)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def array_of(items: Iterable[str]) -> str:
    """Return an array of the given expressions."""
    return f"array({', '.join(items)})"


def literal_array(values: Iterable[str | float | bool]) -> str:
    """Return an array of literals."""
    return array_of(map(literal, values))


def struct_of(**fields: str) -> str:
    """Return a named struct of the given expressions."""
    pairs = ", ".join(f"{literal(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({pairs})"


def over(partition_by: Iterable[str] = (), order: str | None = None) -> str:
    """Return the ``OVER`` clause of a window function."""
    keys = ", ".join(map(quote_identifier, partition_by))
    clauses = (
        f"PARTITION BY {keys}" if keys else "",
        f"ORDER BY {order}" if order else "",
    )
    return f"OVER ({' '.join(clauses)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per expression, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]
