"""Linear and logistic models, fitted by Spark ML and applied as plain column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import cached

# Light L2 regularization keeps the weights finite under collinearity or perfect separation.
_REGULARIZATION = 1e-3
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns, converted to a probability if ``logistic`` is set."""

    weights: dict[str, float]
    intercept: float
    logistic: bool = False

    def prediction(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        score = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-score)) if self.logistic else score

    def to_json(self) -> str:
        """Serialize the model to JSON that :meth:`from_json` can read."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> LinearModel:
        """Deserialize a model written by :meth:`to_json`."""
        return cls(**json.loads(text))


def fit_linear(examples: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a least-squares linear regression, or a constant model if all labels are equal."""
    return _fit(examples, features, label, logistic=False)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a binary logistic regression, or a constant model if either class is missing."""
    return _fit(examples, features, label, logistic=True)


def area_under_roc(examples: DataFrame, score: Column, label: str) -> float | None:
    """Return the ROC AUC of ``score`` for a boolean label, or None if either class is missing."""
    scored = examples.select(
        score.alias("score"), F.col(label).cast("double").alias("label")
    )
    if not scored.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)


def _fit(
    examples: DataFrame, features: Sequence[str], label: str, logistic: bool
) -> LinearModel:
    with cached(
        examples.select(*features, F.col(label).cast("double").alias("label"))
    ) as train_df:
        count, label_sum, has_label_variance = train_df.agg(
            F.count("*"), F.sum("label"), F.min("label") < F.max("label")
        ).first()
        if not has_label_variance:
            return _constant_model(count, label_sum or 0.0, logistic)
        regression = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian",
            regParam=_REGULARIZATION,
            tol=_TOLERANCE,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = regression.fit(assembler.transform(train_df))
    weights = dict(zip(features, map(float, model.coefficients.toArray())))
    return LinearModel(weights, model.intercept, logistic)


def _constant_model(count: int, label_sum: float, logistic: bool) -> LinearModel:
    if logistic:
        return LinearModel(
            {}, math.log((label_sum + 1) / (count - label_sum + 1)), logistic=True
        )
    return LinearModel({}, label_sum / max(count, 1))
