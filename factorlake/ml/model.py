"""The fitted scaler and network pipeline, stored either as files or in a model registry table."""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.config import MODEL_INPUTS, PREDICTION, TARGET
from factorlake.ml.mlp import MLPModel
from factorlake.ml.network import pack_layers
from factorlake.ml.persistence import METADATA_FILE
from factorlake.ml.scaling import ScalerModel, load_or_fit_scaler
from factorlake.operators.evaluation import regression_metrics
from factorlake.session import materialize
from factorlake.sources.files import HadoopPath
from factorlake.sources.tables import summary_table

# Maximum number of models whose weights are held in memory and sent to tasks at once.
MODELS_PER_SCAN = 32

# Stage directories and pipeline metadata, following Spark ML's persistence layout.
_SCALER = "stages/0_scaler"
_NETWORK = "stages/1_network"
_PIPELINE_METADATA = {
    "class": "pyspark.ml.pipeline.PipelineModel",
    "uid": "return_model",
    "paramMap": {"stageUids": ["scaler", "network"], "language": "Python"},
}


class ReturnModel(PipelineModel):
    """A fitted Spark ML pipeline that scales and scores feature rows. ``scaler`` is ``None`` if it is missing."""

    def __init__(self, network: MLPModel, scaler: ScalerModel | None) -> None:
        super().__init__([scaler, network])
        self.network, self.scaler = network, scaler

    def save(self, path: str) -> None:
        """Save both stages under ``path``, overwriting existing ones. ``PipelineModel.load`` can also read them."""
        self.network.write().overwrite().save(f"{path}/{_NETWORK}")
        if self.scaler is not None:
            self.scaler.write().overwrite().save(f"{path}/{_SCALER}")
        if not (
            metadata_path := HadoopPath(SparkSession.active(), path) / METADATA_FILE
        ).exists():
            metadata_path.write_json(_PIPELINE_METADATA)

    @classmethod
    def load(cls, path: str, refit_on: DataFrame | None = None) -> ReturnModel:
        """Load both stages. A missing scaler is an error unless ``refit_on`` provides rows to fit a new one."""
        network = MLPModel.load(f"{path}/{_NETWORK}")
        if refit_on is None:
            return cls(network, ScalerModel.load(f"{path}/{_SCALER}"))
        return cls(
            network, load_or_fit_scaler(refit_on, MODEL_INPUTS, f"{path}/{_SCALER}")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self)

    def output(self) -> Column:
        """Return the prediction column, computed from the scaler's input columns."""
        if self.scaler is None:
            raise ValueError("A network cannot score rows without its scaler.")
        return self.network.output(F.array(*self.scaler.standardized().values()))


def predict(df: DataFrame, model: ReturnModel) -> DataFrame:
    """Add the model's prediction to a batch or streaming DataFrame whose rows have complete inputs."""
    return df.withColumn(model.network.output_col, model.output())


def _from_registry_row(row: Row) -> ReturnModel:
    layers = [(np.array(layer.weights), np.array(layer.bias)) for layer in row.layers]
    network = MLPModel(
        [len(layers[0][0]), *(len(bias) for _, bias in layers)], pack_layers(layers)
    )
    scaler = (
        None
        if row.scaler is None
        else ScalerModel(MODEL_INPUTS, row.scaler.means, row.scaler.scales)
    )
    return ReturnModel(network, scaler)


def load_registered_model(registry: DataFrame, name: str) -> ReturnModel:
    """Load the model ``name`` from a registry table with one row of weights and scaler statistics per model."""
    row = registry.filter(F.col("model_name") == name).first()
    if row is None:
        raise LookupError(f"No model is saved under the name {name!r}.")
    return _from_registry_row(row)


def _evaluate_models(df: DataFrame, registry_rows: list[Row]) -> DataFrame:
    outputs = F.array(*(_from_registry_row(row).output() for row in registry_rows))
    predictions = df.select(TARGET, F.posexplode(outputs).alias("model_no", PREDICTION))
    model_name = F.get(F.lit([row.model_name for row in registry_rows]), "model_no")
    return materialize(
        regression_metrics(predictions, ["model_no"]).select(
            model_name, "pairs", "mse", "mae"
        )
    )


def compare_models(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank registered models that have a scaler by MAE. Each scan of the labelled ``df`` scores a batch of models."""
    metrics = summary_table(
        df.sparkSession,
        [],
        "model_name string, row_count bigint, mse double, mae double",
    )
    models_with_scaler = registry.filter(F.isnotnull("scaler")).toLocalIterator()
    while registry_rows := list(islice(models_with_scaler, MODELS_PER_SCAN)):
        metrics = metrics.union(_evaluate_models(df, registry_rows))
    return metrics.withColumn(
        "place", F.row_number().over(Window.orderBy("mae", "model_name"))
    )
