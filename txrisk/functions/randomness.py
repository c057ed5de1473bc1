"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()``, the results are stable across task retries and repartitioning. ``salt`` keeps
draws that share a seed independent of each other.
"""

from txrisk.functions.sql import literal

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_key(seed: int, salt: str, *key_exprs: str) -> str:
    """Return a uniformly distributed bigint.

    The hash is a bijection on 64-bit integers, so rows that differ only in their last key column
    never collide, provided that column is a bigint.
    """
    return f"xxhash64({literal(salt)}, {literal(seed)}, {', '.join(key_exprs)})"


def random_index(seed: int, salt: str, key_expr: str, size: int) -> str:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return f"pmod({random_key(seed, salt, key_expr)}, {literal(size)})"


def random_fraction(seed: int, salt: str, key_expr: str) -> str:
    """Return a uniformly distributed double in ``[0, 1)``."""
    n_steps = 2**_MANTISSA_BITS
    return f"({random_index(seed, salt, key_expr, n_steps)} / {literal(n_steps)})"
