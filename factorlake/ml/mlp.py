"""A Spark ML model for scoring rows with a trained multilayer perceptron."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.config import PREDICTION
from factorlake.ml.datasets import INPUT_VECTOR
from factorlake.ml.network import forward, sigmoid
from factorlake.ml.persistence import StoredModel
from factorlake.sources.tables import summary_table

PROBABILITY_COL = "prob_up"

_HISTORY_SCHEMA = (
    "epoch int, attempt int, learning_rate double, train_rows bigint, test_rows bigint, "
    "train_loss double, train_mse double, train_mae double, test_loss double, test_mse double, test_mae double"
)


class MLPModel(StoredModel):
    """A multilayer perceptron with ReLU hidden layers that scores the standardized vector ``inputs``.

    ``transform`` adds ``pred_excess_ret``, or ``prob_up`` if ``classify`` is set.

    Args:
        widths: The input size, followed by each layer's output size.
        weights: The weights of all layers as one flat vector.
        history: One record per training epoch.
        settings: The fields of the ``TrainingConfig`` used for training.
    """

    def __init__(
        self,
        widths: Sequence[int],
        weights: Sequence[float] | np.ndarray,
        classify: bool = False,
        history: Sequence[dict[str, Any]] = (),
        settings: Mapping[str, Any] | None = None,
    ) -> None:
        super().__init__()
        self.widths = tuple(widths)
        self.weights = np.asarray(weights, np.float32)
        self.classify = classify
        self.history = list(history)
        self.settings = dict(settings or {})

    def state(self) -> dict[str, Any]:
        return {
            "widths": self.widths,
            "weights": self.weights.tolist(),
            "classify": self.classify,
            "history": self.history,
            "settings": self.settings,
        }

    @property
    def output_col(self) -> str:
        return PROBABILITY_COL if self.classify else PREDICTION

    def output(self, inputs: Column) -> Column:
        """Return the network's output for a vector of standardized inputs, computed with an Arrow UDF."""
        widths = self.widths
        weights = self.weights
        classify = self.classify

        @F.arrow_udf("double")
        def network_output(vectors: pa.Array) -> pa.Array:
            matrix = np.asarray(vectors.flatten()).reshape(len(vectors), widths[0])
            outputs = forward(weights, widths, matrix)
            return pa.array(sigmoid(outputs) if classify else outputs)

        return network_output(inputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.output_col, self.output(F.col(INPUT_VECTOR)))


def training_history(spark: SparkSession, model: MLPModel) -> DataFrame:
    """Return one row per epoch, with training metrics measured during it and holdout metrics measured after it."""
    return summary_table(spark, model.history, _HISTORY_SCHEMA)
