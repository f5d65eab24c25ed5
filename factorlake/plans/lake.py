"""The data lake's table layout, and the write metrics that jobs report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from factorlake import schemas
from factorlake.operators.census import Census
from factorlake.session import new_scratch_path
from factorlake.sources.bucketed import BucketedTable
from factorlake.sources.store import EntityStore
from factorlake.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The tables under one root folder. ``buckets`` sets the bucket count for new stores only."""

    spark: SparkSession
    root: str
    buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake scoped to the session."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ticker_store(self, name: str, schema: str) -> EntityStore:
        """Return a panel store that supports replacing rows by ticker, or by ticker and date."""
        layout = {
            "small_entities": True,
            "buckets": self.buckets,
            "dated_by": "trade_date",
        }
        return EntityStore(
            self.spark, self.path(name), schema, "ticker", ["trade_date"], **layout
        )

    def store(self, name: str, schema: str, key: str, *order: str) -> EntityStore:
        """Return a store that supports replacing rows by ``key``, with any number of rows per key."""
        return EntityStore(
            self.spark, self.path(name), schema, key, order, buckets=self.buckets
        )

    @property
    def raw(self) -> EntityStore:
        """Each company's latest facts document, as fetched."""
        return self.store("raw", schemas.FETCHES, "cik")

    @property
    def bronze(self) -> EntityStore:
        """Each company's concepts per fiscal period, with their source fetch."""
        return self.store("bronze", schemas.VERSIONED_REPORTS, "cik", "period_end")

    @property
    def bronze_by_file(self) -> EntityStore:
        """Concepts per fiscal period, keyed by source file."""
        return self.store(
            "bronze_by_file",
            f"file_name string, {schemas.REPORTS}",
            "file_name",
            "period_end",
        )

    @property
    def prices(self) -> EntityStore:
        """Each symbol's adjusted daily bars."""
        return self.ticker_store("prices", schemas.PRICES)

    @property
    def features(self) -> EntityStore:
        """Each ticker's daily features and labels."""
        return self.ticker_store("features", schemas.FEATURES)

    @property
    def silver_path(self) -> str:
        return self.path("silver")

    @property
    def daily(self) -> BucketedTable:
        """Each company's fundamentals per calendar day, bucketed for joins on company and date."""
        return BucketedTable(
            self.spark, self.path("daily_fundamentals"), ("cik", "as_of")
        )

    @property
    def factors_path(self) -> str:
        return self.path("factors")

    @property
    def shares_path(self) -> str:
        return self.path("shares.csv")

    @property
    def model_path(self) -> str:
        return self.path("model")

    @property
    def predictions_path(self) -> str:
        return self.path("predictions")

    def quarantine(self, name: str, rejected: DataFrame) -> DataFrame:
        """Write rejected input to the quarantine table ``name``, overwriting the previous run's."""
        return write_table(rejected, self.path(f"quarantine/{name}"))

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report that is too large to log."""
        return write_table(df, self.path(f"reports/{name}"))


class WriteResult(NamedTuple):
    """A table as read back after a write, with its row count and entity (company or ticker) count."""

    table: DataFrame
    row_count: int
    entities: int


def write_with_counts(
    name: str, df: DataFrame, target: str | EntityStore, entity_col: str, **options: str
) -> WriteResult:
    """Overwrite a table or store with ``df``, and log the counts observed during the write.

    For a plain table, ``options`` are passed to the Parquet writer.
    """
    metrics = Census(entity_col)
    if isinstance(target, EntityStore):
        target.overwrite(df, metrics.watch)
        table = target.read()
    else:
        table = write_table(metrics.watch(df), target, **options)
    result = WriteResult(table, metrics.row_count, metrics.entities(table))
    log.info(
        "%s has %d rows for %d values of %s",
        name,
        result.row_count,
        result.entities,
        entity_col,
    )
    if metrics.nonfinite:
        log.warning("%s has values that are not finite: %s", name, metrics.nonfinite)
    return result
