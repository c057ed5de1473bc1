"""Encode feature columns as numeric model inputs."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.frames import with_sql_columns, create_local_df
from txrisk.functions.links import total
from txrisk.functions.sql import array_of, literal, literal_array, quote_identifier


@dataclass(frozen=True)
class EncodedFeature:
    """One element of the feature vector, derived from the source column ``group``.

    If ``level`` is set, it is a one-hot indicator: 1 where the column equals that level, else 0.
    Otherwise it is ``(x - center) / spread``, where a null ``x`` is first imputed with ``fill``.
    """

    name: str
    group: str
    level: str | None = None
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding, applied as a projection so that each row is independent.

    Null categories are treated as ``missing_level``. An unseen category encodes as all zeros, or
    as its column's first level if ``unseen_as_first`` is set.
    """

    features: tuple[EncodedFeature, ...]
    missing_level: str | None = None
    unseen_as_first: bool = False

    @property
    def names(self) -> list[str]:
        """The encoded feature names."""
        return [feature.name for feature in self.features]

    @property
    def groups(self) -> dict[str, list[int]]:
        """The indices of the encoded features, keyed by source column."""
        indices: dict[str, list[int]] = {}
        for index, feature in enumerate(self.features):
            indices.setdefault(feature.group, []).append(index)
        return indices

    def elements(self) -> list[str]:
        """Return one SQL expression per encoded feature; none evaluates to null."""
        exprs = [
            (
                _scaled_feature_expr(feature)
                if feature.level is None
                else self._is_any_of([feature])
            )
            for feature in self.features
        ]
        if self.unseen_as_first:
            for first, *others in self.groups.values():
                if self.features[first].level is not None:
                    other_levels = [self.features[index] for index in others]
                    exprs[first] = (
                        f"(1D - {self._is_any_of(other_levels)})" if others else "1D"
                    )
        return exprs

    def array(self) -> str:
        """Return a SQL expression for the feature vector as an array of doubles."""
        blocks = (
            array_of([expr]) if size is None else one_hot_expr(expr, size)
            for expr, size in self._blocks()
        )
        return f"concat({', '.join(blocks)})"

    def weighted_sum(self, weights: Sequence[float]) -> str:
        """Return SQL for the dot product with ``weights``, using one lookup per categorical column."""
        terms, weight_iter = [], iter(weights)
        for expr, size in self._blocks():
            if size is None:
                terms.append(f"{literal(next(weight_iter))} * {expr}")
            else:
                level_weights = [0.0, *(next(weight_iter) for _ in range(size))]
                terms.append(f"{literal_array(level_weights)}[{expr} + 1]")
        return total(terms)

    def with_vector(self, df: DataFrame, column: str) -> DataFrame:
        """Add the features as an MLlib vector, whose storage scales with its non-zero count."""
        blocks = {
            f"_block_{index}": block for index, block in enumerate(self._blocks())
        }
        level_counts = {
            name: size for name, (_, size) in blocks.items() if size is not None
        }
        encoded_df = with_sql_columns(
            df, **{name: expr for name, (expr, _) in blocks.items()}
        )
        for name, size in level_counts.items():
            # Map unseen values to an extra last level, which OneHotEncoder drops.
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            encoded_df = encoded_df.withColumn(
                name, F.pmod(name, F.lit(size + 1))
            ).withMetadata(name, nominal_metadata)
            encoder = OneHotEncoder(inputCol=name, outputCol=f"{name}_flags")
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_columns = [
            f"{name}_flags" if name in level_counts else name for name in blocks
        ]
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol=column
        ).transform(encoded_df)
        # Omit the attribute types so that tree models treat indicators as continuous features.
        vector_metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        return assembled_df.select(
            *map(quote_identifier, df.columns), column
        ).withMetadata(column, vector_metadata)

    def table(self, spark: SparkSession) -> DataFrame:
        """List each encoded feature with its index and source column."""
        rows = [
            (index, feature.name, feature.group)
            for index, feature in enumerate(self.features)
        ]
        schema = "feature_no int, encoded_feature string, feature_group string"
        return create_local_df(spark, rows, schema)

    def to_json(self) -> str:
        """Serialise to JSON without loss of precision."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        """Deserialise an encoding written by :meth:`to_json`."""
        state = json.loads(text)
        features = tuple(EncodedFeature(**feature) for feature in state.pop("features"))
        return cls(features, **state)

    def _blocks(self) -> Iterator[tuple[str, int | None]]:
        """Yield ``(value SQL, None)`` if numeric, or ``(index SQL, level count)`` if categorical."""
        for group, features in groupby(self.features, lambda feature: feature.group):
            features = list(features)
            if features[0].level is None:
                yield from (
                    (_scaled_feature_expr(feature), None) for feature in features
                )
            else:
                index_expr = level_index_expr(
                    self._text(group), [feature.level for feature in features]
                )
                if self.unseen_as_first:
                    index_expr = f"greatest({index_expr}, 0)"
                yield index_expr, len(features)

    def _text(self, group: str) -> str:
        if self.missing_level is None:
            return quote_identifier(group)
        return f"coalesce({quote_identifier(group)}, {literal(self.missing_level)})"

    def _is_any_of(self, indicators: list[EncodedFeature]) -> str:
        level_literals = ", ".join(literal(feature.level) for feature in indicators)
        return f"IF({self._text(indicators[0].group)} IN ({level_literals}), 1D, 0D)"


def level_index_expr(value_expr: str, levels: Sequence[str]) -> str:
    """Return SQL for a value's zero-based index in ``levels``, or -1 if it is null or unseen."""
    levels_expr = f"CAST({literal_array(levels)} AS array<string>)"
    return f"(coalesce(int(array_position({levels_expr}, {value_expr})), 0) - 1)"


def one_hot_expr(index_expr: str, size: int) -> str:
    """Return SQL for a one-hot array. ``index_expr`` is evaluated once; -1 gives all zeros."""
    return f"slice(array_insert(array_repeat(0D, {size}), {index_expr} + 2, 1D), 2, {size})"


def extract_nonzero_elements(df: DataFrame, vector_column: str) -> DataFrame:
    """Replace a vector column with ``feature_count``, ``positions`` and ``nonzero_values``."""
    unwrapped_df = df.withColumn(vector_column, F.unwrap_udt(vector_column))
    values = f"{vector_column}.values"
    # Dense vectors have a null size and null indices.
    indices = f"coalesce({vector_column}.indices, sequence(0, size({values}) - 1))"
    return with_sql_columns(
        unwrapped_df,
        feature_count=f"coalesce({vector_column}.size, size({values}))",
        positions=f"filter({indices}, (position, at) -> {values}[at] <> 0)",
        nonzero_values=f"filter({values}, value -> value <> 0)",
    ).drop(vector_column)


def _scaled_feature_expr(feature: EncodedFeature) -> str:
    imputed_expr = (
        f"coalesce(double({quote_identifier(feature.group)}), {literal(feature.fill)})"
    )
    if feature.center == 0 and feature.spread == 1:
        return imputed_expr
    return f"(({imputed_expr} - {literal(feature.center)}) / {literal(feature.spread)})"
