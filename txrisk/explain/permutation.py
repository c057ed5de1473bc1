"""Permutation importance: how far average precision falls when one feature is shuffled."""

from collections.abc import Sequence
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.columns import ROW_ID
from txrisk.frames import with_sql_columns, create_local_df
from txrisk.functions.randomness import DEFAULT_SEED, random_key
from txrisk.functions.sql import quote_identifier
from txrisk.models.frozen import FrozenModel
from txrisk.models.scoring import score
from txrisk.operators.ordering import add_random_positions
from txrisk.operators.ranking import rank_costly_scores
from txrisk.runtime import materialize, spread

DEFAULT_REPEATS = 5
# The scores of the positives under all shuffles are sent to every task, at 16 bytes each.
MAX_EDGES = 8_000_000

_BASELINE_INDEX = -1
_IMPORTANCE_SCHEMA = """feature string, baseline_average_precision double,
    permutation_importance_mean double, permutation_importance_std double, importance_rank int"""


def permutation_importance(
    rows: DataFrame,
    model: FrozenModel,
    repeats: int = DEFAULT_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Give each source column the mean and deviation of its fall over ``repeats`` shuffles.

    A column is shuffled among all rows while the others, derived ones included, stay. All columns
    and repeats are scored in one pass and ranked in one job. A column that the model ignores is
    not scored and gets exactly 0. ``rows`` is read several times.
    """
    used = model.used_groups()
    inputs = rows.select(ROW_ID, "true_label", *model.encoding.groups)
    scored = _floor_to_positive_scores(
        score(build_permuted_variants(inputs, used, repeats, seed), model), repeats
    )
    areas = rank_costly_scores(scored, ["shuffled", "repeat"]).areas()
    # There is one result per column and repeat, or none without rows.
    precisions = {
        (row.shuffled, row.repeat): row.pr_auc_average_precision
        for row in areas.collect()
    }
    baseline = precisions.pop((_BASELINE_INDEX, 1), 0.0)
    falls = {name: [0.0] * repeats for name in model.encoding.groups}
    for (shuffled, repeat), precision in precisions.items():
        falls[used[shuffled]][repeat - 1] = baseline - precision

    ranked = sorted(falls, key=lambda name: (-fmean(falls[name]), name))
    results = [
        (name, baseline, fmean(falls[name]), pstdev(falls[name]), rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_local_df(rows.sparkSession, results, _IMPORTANCE_SCHEMA)


def build_permuted_variants(
    rows: DataFrame, columns: Sequence[str], repeats: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``rows`` once unchanged and once per repeat and column with that column shuffled.

    ``shuffled`` is the position in ``columns``, or -1. Each repeat puts the rows into a fresh
    random order, and a row takes its value from the row whose place there equals its own place in
    one more random order. That is a uniform permutation of all rows, made by an equi-join.
    """
    copies = with_sql_columns(rows, repeat=f"explode(sequence(0, {repeats}))")
    key = random_key(seed, "permutation", "repeat", ROW_ID)
    placed = add_random_positions(copies, key, by=["repeat"])
    donors = placed.where("repeat > 0").selectExpr(
        "position",
        "repeat",
        *(
            f"{quote_identifier(name)} AS _donated_{number}"
            for number, name in enumerate(columns)
        ),
    )
    pairs = placed.where("repeat = 0").drop("repeat").join(donors, "position")

    every = ", ".join(map(str, range(len(columns))))
    choices = (
        f"concat(IF(repeat = 1, array({_BASELINE_INDEX}), array()), array({every}))"
    )
    pairs = materialize(spread(pairs, "position", "repeat"))
    variants = with_sql_columns(pairs, shuffled=f"explode({choices})")
    swaps = {
        name: f"IF(shuffled = {number}, _donated_{number}, {quote_identifier(name)})"
        for number, name in enumerate(columns)
    }
    return with_sql_columns(variants, **swaps).select(
        *rows.columns, "repeat", "shuffled"
    )


def _floor_to_positive_scores(scored: DataFrame, repeats: int) -> DataFrame:
    """Lower each score to the nearest one that a positive has under the same shuffle, or to 0.

    Average precision only counts the rows at or above each positive's score, so it stays exact,
    while the negatives between two such scores merge before the shuffle. With too many positives
    to send to the tasks, the scores are left as they are.
    """
    scored = with_sql_columns(scored, variant=f"shuffled * {repeats} + repeat")
    positives = (
        scored.where("true_label = 1").select("variant", "risk_score").distinct()
    )
    positives = positives.limit(MAX_EDGES + 1).toArrow()
    if positives.num_rows > MAX_EDGES:
        return scored

    def keys(variants: pa.Array, scores: pa.Array) -> np.ndarray:
        """Pair the two as complex numbers, which sort by variant and then by score."""
        return variants.to_numpy() + 1j * scores.to_numpy()

    edges = np.sort(np.append(keys(*positives.columns), -np.inf))

    @F.arrow_udf("double")
    def lowered(variants: pa.Array, scores: pa.Array) -> pa.Array:
        below = edges[np.searchsorted(edges, keys(variants, scores), "right") - 1]
        return pa.array(np.where(below.real == variants.to_numpy(), below.imag, 0.0))

    return scored.withColumn(
        "risk_score", F.explode(F.array(lowered("variant", "risk_score")))
    )
