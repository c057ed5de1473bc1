"""Per-row SHAP attributions for a model's encoded features."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.arrays import from_matrix, to_matrix
from txrisk.columns import ROW_ID
from txrisk.explain.tree_shapley import compute_shapley_values
from txrisk.frames import with_sql_columns
from txrisk.functions.ratios import percent
from txrisk.functions.sql import (
    array_of,
    literal,
    literal_array,
    to_aliased_columns,
    over,
)
from txrisk.models.frozen import FOREST, LINEAR, FrozenModel
from txrisk.operators.selection import RANK_DECIMALS


@dataclass(frozen=True)
class Explainer:
    """Decomposes a model's output into ``base_value`` plus one SHAP value per encoded feature.

    The output is the log-odds for a boosted or linear model and the score for a forest.
    """

    model: FrozenModel
    base_value: float
    values: Column

    @classmethod
    def of(cls, model: FrozenModel, background_df: DataFrame) -> "Explainer":
        """Build an explainer using training cover for trees, or ``background_df`` for a linear model."""
        return (
            _build_linear_explainer(model, background_df)
            if model.kind == LINEAR
            else _build_tree_explainer(model)
        )

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add a ``shap_values`` array column, in encoded feature order."""
        return df.withColumn("shap_values", self.values)

    def attributions(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and encoded feature, including zero attributions."""
        return self._unnested(df).select(
            ROW_ID,
            *to_aliased_columns(**self._feature_names()),
            "shap_value",
            *to_aliased_columns(base_value=literal(self.base_value)),
        )

    def global_importance(self, df: DataFrame) -> DataFrame:
        """Return the mean absolute SHAP value per encoded feature and its sum per source column."""
        importance_df = (
            self._unnested(df)
            .groupBy("position")
            .agg(
                *to_aliased_columns(
                    mean_abs_shap="avg(abs(shap_value))", mean_shap="avg(shap_value)"
                )
            )
            .select(
                *to_aliased_columns(**self._feature_names()),
                "mean_abs_shap",
                "mean_shap",
            )
        )
        # The windows below run on only one row per encoded feature.
        group_importance_df = with_sql_columns(
            importance_df,
            group_mean_abs_shap=f"sum(mean_abs_shap) {over(['feature_group'])}",
        )
        order_by = f"round(group_mean_abs_shap, {RANK_DECIMALS}) DESC, feature_group"
        return with_sql_columns(
            group_importance_df,
            contribution_percent=percent(
                "group_mean_abs_shap", f"sum(mean_abs_shap) {over()}", 4
            ),
            group_rank=f"dense_rank() {over(order=order_by)}",
        )

    def _unnested(self, df: DataFrame) -> DataFrame:
        # posexplode_outer avoids an empty-array filter that would compute the SHAP values twice.
        return self.with_values(df).selectExpr(
            ROW_ID, "posexplode_outer(shap_values) AS (position, shap_value)"
        )

    def _feature_names(self) -> dict[str, str]:
        features = self.model.encoding.features
        return {
            "encoded_feature": f"{literal_array(feature.name for feature in features)}[position]",
            "feature_group": f"{literal_array(feature.group for feature in features)}[position]",
        }


def _build_tree_explainer(model: FrozenModel) -> Explainer:
    trees = model.trees
    offset, divisor = (
        (0.0, len(trees.roots)) if model.kind == FOREST else (model.intercept, 1)
    )

    @F.arrow_udf("array<double>")
    def tree_shapley(encoded_features: pa.Array) -> pa.Array:
        return from_matrix(
            compute_shapley_values(trees, to_matrix(encoded_features)) / divisor
        )

    base_value = offset + trees.expected_sum() / divisor
    return Explainer(model, base_value, tree_shapley(F.expr(model.encoding.array())))


def _build_linear_explainer(model: FrozenModel, background_df: DataFrame) -> Explainer:
    feature_exprs = model.encoding.elements()
    means = background_df.selectExpr(
        *(f"coalesce(avg({expr}), 0D)" for expr in feature_exprs)
    ).first()
    terms = list(zip(model.coefficients, feature_exprs, means, strict=True))
    shap_exprs = (
        f"{literal(weight)} * ({expr} - {literal(mean)})"
        for weight, expr, mean in terms
    )
    base_value = model.intercept + sum(weight * mean for weight, _, mean in terms)
    return Explainer(model, base_value, F.expr(array_of(shap_exprs)))
