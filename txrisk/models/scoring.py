"""Scoring with frozen models, as a shuffle-free projection that also works on streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.frames import with_sql_columns
from txrisk.functions.links import sigmoid, total
from txrisk.functions.sql import array_of, literal, quote_identifier, struct_of
from txrisk.models.ensembles import EnsembleClassifier
from txrisk.models.frozen import FOREST, LINEAR, FrozenModel

# Trees run as generated JVM code. Above this size, planning and compilation cost more than they
# save, so scoring falls back to the MLlib model if there is one, which also runs in the JVM.
MAX_COMPILED_NODES = 6_000

# Evaluates to zero. The higher-order function excludes its projection from whole-stage codegen, so
# Spark compiles the trees into many small methods. A single huge method is not JIT-compiled and
# runs about ten times slower.
_CODEGEN_SPLIT_EXPR = "aggregate(array(0D), 0D, (total, zero) -> total + zero)"


def score(
    df: DataFrame, model: FrozenModel, max_compiled_nodes: int = MAX_COMPILED_NODES
) -> DataFrame:
    """Add ``risk_score`` to a DataFrame that contains the model features."""
    return score_all(df, [model], max_compiled_nodes).drop("model_name", "threshold")


def score_all(
    df: DataFrame,
    models: Sequence[FrozenModel],
    max_compiled_nodes: int = MAX_COMPILED_NODES,
) -> DataFrame:
    """Score all models in a single scan, returning one row per input row and model.

    Adds the ``model_name``, ``threshold`` and ``risk_score`` columns.
    """
    passthrough_cols = [quote_identifier(name) for name in df.columns]
    input_aliases = {}
    sum_exprs = {}
    results = []
    for index, model in enumerate(models):
        column = f"_model_{index}"
        if model.fitted_folder and len(model.trees.feature) > max_compiled_nodes:
            classifier = EnsembleClassifier.load(model.kind, model.fitted_folder)
            df, risk_score = classifier.score(df, model.encoding, column), column
        else:
            sum_exprs[column], risk_score = _sum_terms_expr(
                model, input_aliases
            ), _probability_expr(model, column)
        results.append(
            struct_of(
                model_name=literal(model.name),
                threshold=literal(model.threshold),
                risk_score=risk_score,
            )
        )
    encoded_df = with_sql_columns(
        df, **{alias: expr for expr, alias in input_aliases.items()}
    )
    # inline() also blocks predicate pushdown, which would duplicate the whole model expression
    # in a downstream filter on the score.
    return with_sql_columns(encoded_df, **sum_exprs).selectExpr(
        *passthrough_cols, f"inline({array_of(results)})"
    )


def _sum_terms_expr(model: FrozenModel, input_aliases: dict[str, str]) -> str:
    """Build a SQL expression that sums the weighted features or the trees' leaf values.

    Tree models share input columns; ``input_aliases`` maps each feature expression to its column
    alias and is updated in place.
    """
    if model.kind == LINEAR:
        return model.encoding.weighted_sum(model.coefficients)
    feature_cols = [
        input_aliases.setdefault(expr, f"_input_{len(input_aliases)}")
        for expr in model.encoding.elements()
    ]
    leaf_exprs = [
        model.trees.leaf_expression(root, feature_cols) for root in model.trees.roots
    ]
    return f"{total(leaf_exprs)} + {_CODEGEN_SPLIT_EXPR}"


def _probability_expr(model: FrozenModel, sum_col: str) -> str:
    if model.kind == FOREST:
        return f"{sum_col} / {len(model.trees.roots)}"
    return sigmoid(sum_col, model.intercept)
