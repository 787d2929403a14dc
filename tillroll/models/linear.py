"""Logistic and Poisson regression, fitted with MLlib and scored as a plain column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, zeroifnull

from tillroll.models.artifacts import PersistableModel

Family = Literal["binomial", "poisson"]

# Light L2 regularisation keeps coefficients finite under collinearity or perfect separation.
_REG_PARAM = 0.01


@dataclass(frozen=True)
class LinearModel(PersistableModel):
    """A generalised linear model that predicts a probability or count from named features."""

    family: Family
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: Column, family: Family
    ) -> Self:
        """Fit on a checkpointed DataFrame. If the label is constant, predict its smoothed mean."""
        labelled = df.select(label.cast("double").alias("label"), *features)
        variation_checks = (F.min(name) < F.max(name) for name in labelled.columns)
        row_count, label_sum, label_varies, *feature_varies = labelled.agg(
            count("*"), zeroifnull(F.sum("label")), *variation_checks
        ).first()
        varying_features = [
            name for name, varies in zip(features, feature_varies) if varies
        ]
        if not (label_varies and varying_features):
            mean = (label_sum + 0.5) / (row_count + 1)
            return cls(
                family,
                math.log(mean / (1 - mean) if family == "binomial" else mean),
                {},
            )

        vector = array_to_vector(array(*varying_features).cast("array<double>"))
        estimator = GeneralizedLinearRegression(
            family=family, regParam=_REG_PARAM, tol=1e-3
        )
        model = estimator.fit(labelled.select("label", vector.alias("features")))
        return cls(
            family,
            model.intercept,
            dict(zip(varying_features, model.coefficients.tolist())),
        )

    def predict(self) -> Column:
        """Return the predicted probability or count as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        linear_predictor = sum(terms, lit(self.intercept))
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else exp(linear_predictor)
        )
