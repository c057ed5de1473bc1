"""Measure class imbalance and derive the class weights and oversampling target."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from txrisk.errors import TrainingDataError
from txrisk.frames import with_sql_columns
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.operators.ranking import CLASS_COUNT_AGGREGATES

# Oversampling stops once there is one positive for every twenty negatives.
OVERSAMPLING_RATIO = 0.05


@dataclass(frozen=True)
class ClassBalance:
    """The class counts of a dataset labelled by ``true_label``."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassBalance":
        """Count the positive and negative rows."""
        return cls(
            **df.agg(*to_aliased_columns(**CLASS_COUNT_AGGREGATES)).first().asDict()
        )

    @property
    def rows(self) -> int:
        """The total row count across both classes."""
        return self.positives + self.negatives

    @property
    def majority_label(self) -> int:
        """The more frequent label, 0 on a tie."""
        return int(self.positives > self.negatives)

    def majority_scores(self, df: DataFrame) -> DataFrame:
        """Score every row with the majority label, as a baseline for trained models."""
        return with_sql_columns(df, risk_score=literal(float(self.majority_label)))

    def require_both_classes(self) -> None:
        """Raise ``TrainingDataError`` if either class is empty."""
        if not (self.positives and self.negatives):
            raise TrainingDataError(
                f"Training needs both classes, but has {self.positives:,} positives"
                f" and {self.negatives:,} negatives."
            )

    def balanced_weight(self) -> str:
        """Return SQL for sample weights that sum to half of :attr:`rows` in each class."""
        positive_weight, negative_weight = (
            self.rows / (2 * max(count, 1))
            for count in (self.positives, self.negatives)
        )
        return _class_value_expr(positive_weight, negative_weight)

    def boost_weight(self) -> str:
        """Return SQL that weights negatives by 1 and positives by the negative-to-positive ratio."""
        return _class_value_expr(self.negatives / max(self.positives, 1), 1.0)

    def weights(self) -> dict[str, str]:
        """Return both sample weight expressions, keyed by column name."""
        return {
            "balanced_weight": self.balanced_weight(),
            "boost_weight": self.boost_weight(),
        }

    def positives_lacking(self, ratio: float = OVERSAMPLING_RATIO) -> int:
        """Return the number of extra positives needed to reach ``ratio`` positives per negative."""
        target_count = int(self.negatives * Fraction(str(ratio)))
        return max(target_count - self.positives, 0)


def _class_value_expr(positive_value: float, negative_value: float) -> str:
    return f"IF(true_label = 1, {literal(positive_value)}, {literal(negative_value)})"
