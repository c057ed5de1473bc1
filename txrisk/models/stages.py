"""``pyspark.ml`` components for preprocessing, oversampling and ranking evaluation.

These let any MLlib classifier run in a ``Pipeline`` or ``CrossValidator`` with the same encoding
and evaluation metric as the built-in candidate models.
"""

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.models.matrices import TrainingMatrix, oversampled_matrix
from txrisk.operators.encoding import Encoding
from txrisk.operators.imbalance import OVERSAMPLING_RATIO, ClassBalance
from txrisk.operators.neighbours import NEIGHBOURS
from txrisk.operators.oversampling import Oversampler
from txrisk.operators.preprocessing import Preprocessor
from txrisk.operators.ranking import rank_costly_scores


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns imputation medians, category levels and, if ``scale`` is set, feature scaling."""

    scale = Param(
        Params._dummy(), "scale", "Whether numeric features are standardised."
    )

    def __init__(self, scale: bool = True) -> None:
        super().__init__()
        self.set(self.scale, scale)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        encoding = Preprocessor.fit(dataset).encoding(self.getOrDefault(self.scale))
        return FeatureEncoderModel(encoding)


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted encoding and adds the ``features`` vector column."""

    state = Param(Params._dummy(), "state", "The fitted encoding, as JSON.")

    def __init__(self, encoding: Encoding | None = None) -> None:
        super().__init__()
        if encoding is not None:
            self.set(self.state, encoding.to_json())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Encoding.from_json(self.getOrDefault(self.state)).with_vector(
            dataset, "features"
        )


class OversampledClassifier(Estimator):
    """Fits the preprocessor, adds synthetic positives and trains a probabilistic classifier.

    The input must contain the model features, ``row_id`` and ``true_label``. The result is a plain
    ``PipelineModel`` of the encoder and the classifier, so scoring never resamples.
    """

    classifier = Param(Params._dummy(), "classifier", "The MLlib classifier to fit.")
    ratio = Param(
        Params._dummy(), "ratio", "Positives per negative after oversampling."
    )
    k = Param(Params._dummy(), "k", "The number of neighbours to draw a partner from.")
    seed = Param(Params._dummy(), "seed", "The seed of the synthetic rows.")

    def __init__(
        self,
        classifier: ProbabilisticClassifier,
        ratio: float = OVERSAMPLING_RATIO,
        k: int = NEIGHBOURS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__()
        self._set(classifier=classifier, ratio=ratio, k=k, seed=seed)

    def resample(self, train_df: DataFrame) -> TrainingMatrix:
        """Return the encoded, oversampled training matrix."""
        balance = ClassBalance.of(train_df)
        balance.require_both_classes()
        options = {name: self.getOrDefault(name) for name in ("ratio", "k", "seed")}
        return oversampled_matrix(
            train_df, balance, Oversampler(Preprocessor.fit(train_df), **options)
        )

    def fit_resampled(self, matrix: TrainingMatrix) -> PipelineModel:
        """Fit the classifier on the output of :meth:`resample`."""
        classifier = self.getOrDefault(self.classifier).copy()
        classifier.setFeaturesCol("features").setLabelCol(
            "true_label"
        ).setProbabilityCol("probability")
        return PipelineModel(
            [FeatureEncoderModel(matrix.encoding), classifier.fit(matrix.rows)]
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.fit_resampled(self.resample(dataset))


class AveragePrecisionEvaluator(Evaluator, HasLabelCol, HasProbabilityCol):
    """Computes exact average precision from a classifier's predicted probabilities."""

    def __init__(self, label: str = "true_label") -> None:
        super().__init__()
        self.set(self.labelCol, label)

    def _evaluate(self, dataset: DataFrame) -> float:
        scored_df = dataset.select(
            F.col(self.getLabelCol()).alias("true_label"),
            vector_to_array(F.col(self.getProbabilityCol()))[1].alias("risk_score"),
        )
        return rank_costly_scores(scored_df).areas().first().pr_auc_average_precision
