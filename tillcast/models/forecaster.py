"""A model together with the encoder that it was trained with."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from tillcast.operators.encoding import FeatureEncoder


class Model(Protocol):
    def prediction(self, where: Column | None = None) -> Column:
        """Return the predicted sales column for encoded rows, null for rows not matching ``where``."""

    def to_record(self) -> dict:
        """Return the model fields to store in a saved run."""


@dataclass(frozen=True)
class Forecaster:
    """A model and encoder that forecast directly from feature rows, plus training metadata.

    ``mae`` is the validation error, ``curve`` is the validation error after each boosting round, and
    ``power`` is the Tweedie variance power.
    """

    model: Model
    encoder: FeatureEncoder
    mae: float | None = None
    curve: tuple[float, ...] = ()
    power: float | None = None

    def predict(self, features: DataFrame, where: Column | None = None) -> DataFrame:
        """Encode features exactly as in training and add ``predicted_sales``, null for rows not matching ``where``."""
        return self.encoder.transform(features).withColumn(
            "predicted_sales", self.model.prediction(where)
        )
