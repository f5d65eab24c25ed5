"""Prepare feature table rows for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.config import MODEL_INPUTS, TARGET
from factorlake.functions.finance import market_cap_log
from factorlake.operators.cleaning import drop_incomplete

INPUT_VECTOR = "inputs"


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Recompute ``market_cap_log`` to keep it consistent between training and scoring."""
    return features.withColumn("market_cap_log", market_cap_log("market_cap"))


def filter_scorable_rows(
    features: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the rows in which every input is finite."""
    return drop_incomplete(with_model_inputs(features), input_cols)


def filter_trainable_rows(
    features: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the scorable rows that also have a finite excess return."""
    return filter_scorable_rows(features, [*input_cols, TARGET])


def assemble_features(df: DataFrame, cols: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Combine ``cols`` into the single-precision feature vector ``inputs``."""
    return df.withColumn(INPUT_VECTOR, F.array(*cols).cast("array<float>"))


def get_input_names(df: DataFrame) -> list[str]:
    """Return the feature names that the scaler stored in the ``inputs`` column's metadata."""
    return df.schema[INPUT_VECTOR].metadata["names"]
