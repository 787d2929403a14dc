"""Segment customers by clustering on recency, frequency and spend (RFM)."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from tillroll.functions.money import clamp_to_finite
from tillroll.models.artifacts import PersistableModel
from tillroll.models.clustering import Centres, fit_centres, nearest_centre

_MEASURES = ("recency_days", "frequency", "spend")
# Floating-point sums vary slightly between runs; rounding keeps the model reproducible.
_DIGITS = 9


@dataclass(frozen=True)
class Segmentation(PersistableModel):
    """Standardisation parameters and cluster centres for the log-transformed RFM features."""

    means: list[float]
    deviations: list[float]
    centres: Centres

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 5) -> Self:
        """Cluster the customers. Segments are numbered in ascending order of spend."""
        features = _log_measures()
        moments = customers.agg(*map(avg, features), *map(stddev_pop, features)).first()
        moments = [round(moment or 0.0, _DIGITS) for moment in moments]
        scaler = cls(moments[: len(features)], moments[len(features) :], [])
        centres = fit_centres(customers.select(scaler._point()), num_segments)
        return replace(scaler, centres=sorted(centres, key=lambda centre: centre[::-1]))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Assign each customer to the ``segment`` with the nearest cluster centre."""
        segment = nearest_centre(self.centres)["index"]
        return (
            customers.select("*", self._point())
            .withColumn("segment", segment)
            .drop("point")
        )

    def _point(self) -> Column:
        scaled_features = (
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                _log_measures(), self.means, self.deviations
            )
        )
        return array(*scaled_features).alias("point")


def _log_measures() -> list[Column]:
    return [log1p(greatest(clamp_to_finite(col(name)), lit(0.0))) for name in _MEASURES]
