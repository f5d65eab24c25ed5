"""Standardize features using their mean and population standard deviation.

Spark ML's ``StandardScaler`` uses the sample standard deviation, which would not match scalers fitted elsewhere.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from itertools import compress
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.config import MODEL_INPUTS
from factorlake.functions.numeric import clip
from factorlake.ml.datasets import INPUT_VECTOR
from factorlake.ml.persistence import StoredModel, make_param
from factorlake.ml.splits import on_sides
from factorlake.operators.cleaning import UnusableInputError
from factorlake.sources.tables import summary_table

_STABLE_DIGITS = 9
# Spark slows down with hundreds of aggregate expressions, so wider tables are aggregated as NumPy matrices.
MAX_AGGREGATED_COLUMNS = 32
_SUMMARY_SCHEMA = "pos bigint, row_count bigint, known bigint, total double, squares double, least double, most double"


class MissingScalerWarning(UserWarning):
    """A network is used with a scaler other than the one it was trained with."""


class ScalerModel(StoredModel):
    """A fitted scaler. ``transform`` adds the standardized ``cols`` as the vector ``inputs``."""

    def __init__(
        self,
        cols: Sequence[str],
        means: Sequence[float],
        scales: Sequence[float],
        row_count: int | None = None,
        limits: Mapping[str, Sequence[float]] | None = None,
    ) -> None:
        super().__init__()
        self.cols = list(cols)
        self.means = list(means)
        self.scales = list(scales)
        self.row_count = row_count
        self.limits = dict(limits or {})

    def state(self) -> dict[str, Any]:
        return {
            name: getattr(self, name)
            for name in ("cols", "means", "scales", "row_count", "limits")
        }

    def standardized(self) -> dict[str, Column]:
        """Return ``(x - mean) / scale`` for each column, in double precision, after clipping to any ``limits``."""
        clipped = {
            name: clip(F.col(name), *limits) for name, limits in self.limits.items()
        }
        statistics = zip(self.cols, self.means, self.scales, strict=True)
        return {
            name: (clipped.get(name, F.col(name)) - mean) / scale
            for name, mean, scale in statistics
        }

    def limited_to(self, rows: DataFrame) -> ScalerModel:
        """Return a copy that clips each column to its range in ``rows``, as ReLU networks extrapolate without bound."""
        ranges = rows.agg(
            *(F.array(F.min(name), F.max(name)).alias(name) for name in self.cols)
        ).first()
        return ScalerModel(
            self.cols, self.means, self.scales, self.row_count, ranges.asDict()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = dataset.withColumn(
            INPUT_VECTOR, F.array(*self.standardized().values())
        )
        return scaled.withMetadata(INPUT_VECTOR, {"names": self.cols})

    def fill_missing(self, df: DataFrame) -> DataFrame:
        """Impute nulls with each column's fitted mean."""
        return df.fillna(dict(zip(self.cols, self.means)))

    def without_empty_columns(self) -> ScalerModel:
        """Return a copy without the columns that were entirely null during fitting."""
        has_mean = [mean is not None for mean in self.means]
        cols, means, scales = (
            list(compress(values, has_mean))
            for values in (self.cols, self.means, self.scales)
        )
        return ScalerModel(cols, means, scales, self.row_count)

    def with_neutral_empty_columns(self) -> ScalerModel:
        """Return a copy with mean 0 and scale 1 for the columns that were entirely null during fitting."""
        means = [mean or 0.0 for mean in self.means]
        scales = [scale or 1.0 for scale in self.scales]
        return ScalerModel(self.cols, means, scales, self.row_count)

    def stabilized(self) -> ScalerModel:
        """Return a copy with the statistics rounded to remove digits that depend on summation order.

        Training amplifies any difference in its inputs, so this rounding is required for reproducibility.
        """
        decimals = [
            _STABLE_DIGITS - math.ceil(math.log10(scale)) for scale in self.scales
        ]
        means, scales = (
            list(map(round, values, decimals)) for values in (self.means, self.scales)
        )
        return ScalerModel(self.cols, means, scales, self.row_count)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        statistics = enumerate(zip(self.cols, self.means, self.scales))
        rows = [
            {
                "feature": name,
                "pos": pos,
                "row_count": self.row_count,
                "mean": mean,
                "scale": scale,
            }
            for pos, (name, mean, scale) in statistics
        ]
        return summary_table(
            spark,
            rows,
            "feature string, pos int, row_count bigint, mean double, scale double",
        )


class Scaler(Estimator):
    """The first Spark ML pipeline stage. Runs :func:`fit_scaler`, drops all-null columns and rounds the statistics."""

    cols = make_param("cols", "the columns that become the vector of inputs")
    train_only = make_param(
        "train_only", "whether only rows on the train side give the statistics"
    )
    limited = make_param(
        "limited", "whether inputs are held within the range that was fitted on"
    )
    state_path = make_param(
        "state_path", "where an interrupted run finds the scaler that it used, or None"
    )

    def __init__(
        self,
        cols: Sequence[str] = MODEL_INPUTS,
        train_only: bool = False,
        limited: bool = False,
        state_path: str | None = None,
    ) -> None:
        super().__init__()
        self._set(
            cols=cols, train_only=train_only, limited=limited, state_path=state_path
        )

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        scaler_path = (
            state_path := self.getOrDefault(self.state_path)
        ) and f"{state_path}/scaler"
        if scaler_path and ScalerModel.is_saved(dataset.sparkSession, scaler_path):
            return ScalerModel.load(scaler_path)
        fit_df = (
            on_sides(dataset, "train")
            if self.getOrDefault(self.train_only)
            else dataset
        )
        scaler = fit_scaler(fit_df, self.getOrDefault(self.cols))
        if scaler.row_count == 0:
            raise UnusableInputError(
                "No row has complete inputs and a label, so there is nothing to train on."
            )
        scaler = scaler.without_empty_columns().stabilized()
        if self.getOrDefault(self.limited):
            scaler = scaler.limited_to(fit_df)
        if scaler_path:
            scaler.write().overwrite().save(scaler_path)
        return scaler


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-feature statistics for each batch. ``squares`` is the sum of squared deviations from the batch mean."""
    for batch in filter(len, batches):
        flat = batch["vector"].flatten()
        values, is_valid = (
            np.asarray(array).reshape(len(batch), -1)
            for array in (flat, flat.is_valid())
        )
        counts = is_valid.sum(axis=0)
        with np.errstate(all="ignore"):
            totals = np.where(is_valid, values, 0).sum(axis=0)
            deviations = np.where(is_valid, values - totals / counts, 0)
        summaries = {
            "pos": np.arange(len(counts)),
            "row_count": np.full(len(counts), len(batch)),
            "known": counts,
            "total": totals,
            "squares": np.einsum("ij,ij->j", deviations, deviations),
            "least": pa.array(
                np.where(is_valid, values, np.inf).min(axis=0), mask=counts == 0
            ),
            "most": pa.array(
                np.where(is_valid, values, -np.inf).max(axis=0), mask=counts == 0
            ),
        }
        yield pa.record_batch(summaries)


def _fit_wide_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Fit a scaler by merging per-batch statistics (Chan, Golub and LeVeque, The American Statistician 1983)."""
    vectors = df.select(
        F.array(*(F.col(name).cast("double") for name in cols)).alias("vector")
    )
    mean = F.expr(
        "try_divide(sum(total) over (partition by pos), sum(known) over (partition by pos))"
    )
    summaries = vectors.mapInArrow(_summarize, _SUMMARY_SCHEMA).withColumn("mean", mean)
    stddev = F.expr(
        "sqrt(try_divide(sum(squares + known * pow(try_divide(total, known) - mean, 2)), sum(known)))"
    )
    statistics = _mean_and_scale(F.min("least"), F.max("most"), F.max("mean"), stddev)
    column_stats = sorted(
        summaries.groupBy("pos").agg(F.sum("row_count"), statistics).collect()
    )
    if not column_stats:
        return ScalerModel(cols, [None] * len(cols), [None] * len(cols), 0)
    return ScalerModel(
        cols, *zip(*(pair for _, _, pair in column_stats)), column_stats[0][1]
    )


def _mean_and_scale(
    least: Column, most: Column, mean: Column, stddev: Column
) -> Column:
    return F.when(
        (least == most) | (stddev == 0), F.array(least, F.lit(1.0))
    ).otherwise(F.array(mean, stddev))


def fit_scaler(df: DataFrame, cols: Sequence[str] = MODEL_INPUTS) -> ScalerModel:
    """Fit a scaler in one scan. A constant column gets scale 1, so it standardizes to zeros."""
    if len(cols) > MAX_AGGREGATED_COLUMNS:
        return _fit_wide_scaler(df, cols)

    def build_stats_expr(name: str) -> Column:
        value = F.col(name).cast("double")
        return _mean_and_scale(
            F.min(value), F.max(value), F.avg(value), F.stddev_pop(value)
        )

    row_count, *column_stats = df.agg(
        F.count("*"), *map(build_stats_expr, cols)
    ).first()
    return ScalerModel(cols, *zip(*column_stats), row_count)


def apply_scaler(df: DataFrame, scaler: ScalerModel) -> DataFrame:
    """Replace the scaler's columns with their standardized values."""
    return df.withColumns(scaler.standardized())


def load_or_fit_scaler(df: DataFrame, cols: Sequence[str], path: str) -> ScalerModel:
    """Load the scaler at ``path``. If it is missing, warn, fit one on ``df`` and save it for later runs."""
    if not ScalerModel.is_saved(df.sparkSession, path):
        warnings.warn(
            f"No scaler is saved at {path}. Fitting one on the rows to score, which may shift the predictions.",
            MissingScalerWarning,
            stacklevel=2,
        )
        fit_scaler(df, cols).save(path)
    return ScalerModel.load(path)
