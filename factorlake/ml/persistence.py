"""Spark ML parameter helpers and JSON persistence for small fitted models (a few thousand values)."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from factorlake.sources.files import HadoopPath

# Spark ML reads a saved stage's class from this file, so the models also load as part of a PipelineModel.
METADATA_FILE = "metadata/part-00000"


def make_param(name: str, doc: str) -> Param:
    """Declare a class-level estimator parameter. Each instance gets its own copy."""
    return Param(Params._dummy(), name, doc)


class _Writer(MLWriter):
    def __init__(self, model: StoredModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model_class = type(self._model)
        metadata = {
            "class": f"{model_class.__module__}.{model_class.__name__}",
            "state": self._model.state(),
        }
        (HadoopPath(self.sparkSession, path) / METADATA_FILE).write_json(metadata)


class _Reader(MLReader):
    def __init__(self, kind: type[StoredModel]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> StoredModel:
        return self._kind(
            **(HadoopPath(self.sparkSession, path) / METADATA_FILE).read_json()["state"]
        )


class StoredModel(Model, MLReadable, MLWritable):
    """Base class for models that support ``save(path)``, ``write().overwrite().save(path)`` and ``load(path)``."""

    @abstractmethod
    def state(self) -> dict[str, Any]:
        """Return the constructor arguments as JSON-serializable values."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return (HadoopPath(spark, path) / METADATA_FILE).exists()

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)
