"""SMOTE-NC oversampling for numeric and categorical features (Chawla et al., JAIR 16, 2002).

Oversampling applies only to training data, never to rows being scored.
"""

import statistics
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk.columns import ROW_ID
from txrisk.errors import TrainingDataError
from txrisk.frames import with_sql_columns, create_local_df
from txrisk.functions.randomness import (
    DEFAULT_SEED,
    random_fraction,
    random_index,
    random_key,
)
from txrisk.functions.sql import array_of, to_aliased_columns, quote_identifier
from txrisk.operators.imbalance import OVERSAMPLING_RATIO, ClassBalance
from txrisk.operators.neighbours import NEIGHBOURS, NeighbourSearch
from txrisk.operators.ordering import add_random_positions
from txrisk.operators.preprocessing import Preprocessor
from txrisk.runtime import materialize

_SYNTHETIC_SCHEMA = """synthetic_no bigint, source_id bigint, neighbour_id bigint, gap double,
                       numbers array<double>, codes array<int>"""


@dataclass(frozen=True)
class Oversampler:
    """Adds synthetic positives to training data until the positive-to-negative ratio is ``ratio``.

    It operates on the scaled numeric features and category codes from ``preprocessor``.
    """

    preprocessor: Preprocessor
    ratio: float = OVERSAMPLING_RATIO
    k: int = NEIGHBOURS
    seed: int = DEFAULT_SEED
    max_visits: int | None = None

    def minority_neighbours(self, train: DataFrame) -> DataFrame:
        """Return each positive's ``k`` nearest neighbours among the other positives."""
        return self._neighbours(self._positives(train))

    def synthetic_positives(self, train: DataFrame, balance: ClassBalance) -> DataFrame:
        """Generate the positives needed to reach ``ratio``, numbered from 1 in ``synthetic_no``.

        Numeric features are interpolated by a random fraction, ``gap``, between a random positive
        and a randomly chosen neighbour. Each category code is the mode over all of that
        positive's neighbours.
        """
        spark = train.sparkSession
        synthetic_count = balance.positives_lacking(self.ratio)
        if not synthetic_count:
            return create_local_df(spark, [], _SYNTHETIC_SCHEMA)
        if balance.positives <= self.k:
            raise TrainingDataError(
                f"Oversampling needs more than {self.k} positives, but has {balance.positives}."
            )
        draws_df = spark.range(1, synthetic_count + 1).select(
            *to_aliased_columns(
                synthetic_no="id",
                position=random_index(self.seed, "source", "id", balance.positives),
                choice=random_index(self.seed, "neighbour", "id", self.k),
                gap=random_fraction(self.seed, "gap", "id"),
            )
        )
        sampled_df = draws_df.join(self._sources(self._positives(train)), "position")
        interpolated_expr = array_of(
            f"numbers[{index}] + gap * (partner.numbers[{index}] - numbers[{index}])"
            for index in range(len(self.preprocessor.numeric))
        )
        return with_sql_columns(sampled_df, partner="partners[choice]").selectExpr(
            "synthetic_no",
            f"{ROW_ID} AS source_id",
            "partner.neighbour_id",
            "gap",
            f"{interpolated_expr} AS numbers",
            "codes",
        )

    def resampled_matrix(self, train: DataFrame, balance: ClassBalance) -> DataFrame:
        """Return the original and synthetic rows with their category codes one-hot encoded."""
        original_df = self._points(train).selectExpr(
            "FALSE AS synthetic",
            f"{ROW_ID} AS row_no",
            "true_label",
            "numbers",
            "codes",
        )
        synthetic_df = self.synthetic_positives(train, balance).selectExpr(
            "TRUE AS synthetic",
            "synthetic_no AS row_no",
            "tinyint(1) AS true_label",
            "numbers",
            "codes",
        )
        one_hot_exprs = [
            self.preprocessor.expand_code(name, f"codes[{index}]")
            for index, name in enumerate(self.preprocessor.levels)
        ]
        features_expr = f"concat({', '.join(['numbers', *one_hot_exprs])})"
        return with_sql_columns(
            original_df.unionByName(synthetic_df), features=features_expr
        ).drop("numbers", "codes")

    def _points(self, df: DataFrame) -> DataFrame:
        return self.preprocessor.scale_and_code(df).select(
            ROW_ID,
            "true_label",
            *to_aliased_columns(
                numbers=array_of(map(quote_identifier, self.preprocessor.numeric)),
                codes=_int_array_expr(
                    quote_identifier(f"{name}_code")
                    for name in self.preprocessor.levels
                ),
            ),
        )

    def _positives(self, train: DataFrame) -> DataFrame:
        return materialize(
            self._points(train.where("true_label = 1")).drop("true_label")
        )

    def _neighbours(self, positives_df: DataFrame) -> DataFrame:
        # Penalise a category mismatch by the median standard deviation of the positives' numeric
        # features.
        stddevs = positives_df.selectExpr(
            *(
                f"coalesce(stddev_pop(numbers[{index}]), 0D)"
                for index in range(len(self.preprocessor.numeric))
            )
        ).first()
        search = NeighbourSearch(
            statistics.median(stddevs), self.k, self.max_visits, self.seed
        )
        return search.run(positives_df)

    def _sources(self, positives_df: DataFrame) -> DataFrame:
        """Index the positives from 0 and attach their ``k`` neighbours and those neighbours' modes."""
        mode_exprs = (
            f"mode(codes[{index}], TRUE)"
            for index in range(len(self.preprocessor.levels))
        )
        # Duplicate positives share the same few neighbours, which skews the join key. Adaptive
        # query execution splits the skewed keys, and the aggregation has exactly k rows per key.
        neighbours_df = (
            self._neighbours(positives_df)
            .join(
                positives_df.withColumnRenamed(ROW_ID, "neighbour_id"), "neighbour_id"
            )
            .groupBy(ROW_ID)
            .agg(
                *to_aliased_columns(
                    partners="sort_array(collect_list(struct(neighbour_id, numbers)))",
                    codes=_int_array_expr(mode_exprs),
                )
            )
        )
        numbered_df = add_random_positions(
            positives_df.drop("codes"), random_key(self.seed, "order", ROW_ID)
        )
        return numbered_df.join(neighbours_df, ROW_ID)


def _int_array_expr(exprs: Iterable[str]) -> str:
    return f"CAST({array_of(exprs)} AS array<int>)"
