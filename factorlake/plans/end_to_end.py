"""Resumable end-to-end pipeline, from fetched documents and price bars to predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorlake.config import (
    DEFAULT_FEATURES,
    DEFAULT_TRAINING,
    FeatureConfig,
    TrainingConfig,
)
from factorlake.plans import features, fundamentals, landing, modelling
from factorlake.plans.lake import Lake
from factorlake.sources.files import HadoopPath

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "prices", "features", "model", "predictions")


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run over the given inputs. Each stage reads the output of upstream stages.

    Each completed stage writes a completion marker under ``run_id``. Rerunning with the same ID skips those
    stages and restarts the interrupted one. A new ID, such as the next day's date, reruns every stage.
    """

    lake: Lake
    run_id: str
    fetches: DataFrame
    bars: DataFrame
    universe: DataFrame
    shares: DataFrame
    config: FeatureConfig = DEFAULT_FEATURES
    training: TrainingConfig = DEFAULT_TRAINING

    def run(self, until: str = STAGES[-1]) -> dict[str, int]:
        """Run the pending stages up to and including ``until``, and return each stage's row count."""
        stage_fns = (
            self._bronze,
            self._silver,
            self._prices,
            self._features,
            self._model,
            self._predictions,
        )
        row_counts = {}
        for stage, run_stage in zip(STAGES[: STAGES.index(until) + 1], stage_fns):
            marker = HadoopPath(self.lake.spark, f"{self._folder}/{stage}.json")
            if marker.exists():
                log.info("Stage %s is finished already.", stage)
            else:
                marker.write_json({"row_count": run_stage()})
            row_counts[stage] = marker.read_json()["row_count"]
            log.info("Stage %s has %d rows.", stage, row_counts[stage])
        return row_counts

    @property
    def _folder(self) -> str:
        return self.lake.path(f"runs/{self.run_id}")

    def _bronze(self) -> int:
        fundamentals.build_bronze(self.lake, self.fetches)
        return self.lake.bronze.read().count()

    def _silver(self) -> int:
        return fundamentals.build_silver(self.lake, self.lake.bronze.read()).row_count

    def _prices(self) -> int:
        return landing.land_prices(
            self.lake, self.bars, self.universe, self.config
        ).count()

    def _features(self) -> int:
        lake = self.lake
        silver = fundamentals.read_silver(lake)
        prices = lake.prices.read()
        return features.build_features(
            lake, silver, prices, self.universe, self.shares, self.config
        ).row_count

    def _model(self) -> int:
        features_df = self.lake.features.read()
        state_path = f"{self._folder}/training"
        metrics = modelling.train_model(
            features_df, self.lake.model_path, self.training, state_path=state_path
        ).metrics
        return metrics["train_rows"] + metrics["test_rows"]

    def _predictions(self) -> int:
        lake = self.lake
        paths = (lake.model_path, lake.predictions_path)
        return modelling.score(
            lake.spark, lake.features.read(), *paths, latest=True, strict=True
        ).row_count
