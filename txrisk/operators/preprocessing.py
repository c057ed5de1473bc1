"""Imputation, scaling and categorical encoding, fitted on training data only.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` the sample standard
deviation. These models use the exact median and the population standard deviation, so both are
computed here.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import CATEGORICAL_FEATURES, MISSING_LEVEL
from txrisk.frames import (
    collect_bounded,
    with_sql_columns,
    create_local_df,
    unpivot_columns,
)
from txrisk.functions.sql import literal, quote_identifier
from txrisk.operators.distributions import Distributions
from txrisk.operators.encoding import (
    EncodedFeature,
    Encoding,
    one_hot_expr,
    level_index_expr,
)
from txrisk.operators.features import NUMERIC_FEATURES
from txrisk.runtime import run_concurrently

# Every level becomes a model input; a column with higher cardinality is effectively an identifier.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class NumericStatistics:
    """A feature's median, and its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    std: float


@dataclass(frozen=True)
class Preprocessor:
    """Fitted numeric statistics and category levels, used to transform new data."""

    numeric: dict[str, NumericStatistics]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> "Preprocessor":
        """Fit on ``train``, which is scanned several times. Numeric values must be finite or null."""
        fit_tasks = [
            partial(_compute_numeric_statistics, train, numeric),
            partial(_collect_category_levels, train, categorical),
        ]
        return cls(*run_concurrently(train.sparkSession, fit_tasks))

    def to_record(self) -> dict[str, Any]:
        """Return the fitted state as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "Preprocessor":
        """Restore a preprocessor from the output of :meth:`to_record`."""
        numeric = {
            name: NumericStatistics(**values)
            for name, values in record["numeric"].items()
        }
        return cls(numeric, record["levels"])

    def encoding(self, scale: bool, unseen_as_first: bool = False) -> Encoding:
        """Return the encoding: imputed numeric features, then a one-hot indicator per level."""
        numeric_features = [
            (
                EncodedFeature(
                    name, name, fill=stats.median, center=stats.mean, spread=stats.std
                )
                if scale
                else EncodedFeature(name, name, fill=stats.median)
            )
            for name, stats in self.numeric.items()
        ]
        indicators = [
            EncodedFeature(f"{name}_{level}", name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]
        return Encoding(
            (*numeric_features, *indicators), MISSING_LEVEL, unseen_as_first
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """List every encoded feature with its source column and, if numeric, its statistics."""
        rows = [
            (index, feature.name, feature.group)
            + (
                (feature.fill, feature.center, feature.spread)
                if feature.level is None
                else (None,) * 3
            )
            for index, feature in enumerate(self.encoding(scale=True).features)
        ]
        schema = """feature_no int, encoded_feature string, feature_group string,
                    median_value double, mean_value double, std_value double"""
        return create_local_df(spark, rows, schema)

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute numeric nulls with the medians and add a per-row ``imputed_count``."""
        null_count_expr = " + ".join(
            f"int({quote_identifier(name)} IS NULL)" for name in self.numeric
        )
        return with_sql_columns(
            df, **self._numbers(scale=False), imputed_count=null_count_expr
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the numeric features; a constant feature becomes 0."""
        return with_sql_columns(df, **self._numbers(scale=True))

    def scale_and_code(self, df: DataFrame) -> DataFrame:
        """Standardise numeric features and add each category's index as ``X_code``, 0 if unseen."""
        code_exprs = {
            f"{name}_code": f"greatest({self._position(name)}, 0)"
            for name in self.levels
        }
        return with_sql_columns(self.scale(df), **code_exprs)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """One-hot encode each categorical column as ``X_vector``; an unseen level gives all zeros."""
        vector_exprs = {
            f"{name}_vector": one_hot_expr(self._position(name), len(levels))
            for name, levels in self.levels.items()
        }
        return with_sql_columns(df, **vector_exprs)

    def expand_code(self, name: str, code_expr: str) -> str:
        """Return SQL that one-hot encodes a category code, rounded and clipped to the known levels."""
        level_count = len(self.levels[name])
        return one_hot_expr(
            f"int(least(greatest(rint({code_expr}), 0), {level_count - 1}))",
            level_count,
        )

    def _numbers(self, scale: bool) -> dict[str, str]:
        return dict(zip(self.numeric, self.encoding(scale).elements(), strict=False))

    def _position(self, name: str) -> str:
        value_expr = f"coalesce({quote_identifier(name)}, {literal(MISSING_LEVEL)})"
        return level_index_expr(value_expr, self.levels[name])


def _compute_numeric_statistics(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, NumericStatistics]:
    if not columns:
        return {}
    distributions = Distributions(
        train, {name: f"double({quote_identifier(name)})" for name in columns}
    )
    medians = distributions.medians()

    def compute_imputed_statistics(name: str) -> NumericStatistics:
        """Derive the statistics after median imputation from the moments of the non-null values."""
        if name not in medians:
            return NumericStatistics(0.0, 0.0, 1.0)
        median = medians[name]
        moments = distributions.moments(name)
        if moments.low == moments.high:
            return NumericStatistics(median, median, 1.0)
        null_fraction = 1 - distributions.sizes[name] / distributions.rows
        shift = median - moments.mean
        variance = (
            moments.squares / distributions.rows
            + null_fraction * (1 - null_fraction) * shift * shift
        )
        mean = moments.mean + null_fraction * shift
        return NumericStatistics(median, mean, math.sqrt(variance) or 1.0)

    return {name: compute_imputed_statistics(name) for name in columns}


def _collect_category_levels(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Return each column's distinct values in code point order."""
    if not columns:
        return {}
    levels_df = unpivot_columns(train, columns, "level").fillna(
        {"level": MISSING_LEVEL}
    )
    level_rows = collect_bounded(
        levels_df.distinct(), MAX_LEVELS, "category levels"
    ).to_pylist()
    return {
        name: sorted(row["level"] for row in level_rows if row["column_name"] == name)
        for name in columns
    }
