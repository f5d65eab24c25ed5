"""Helpers for running streaming queries that checkpoint to the lake."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorlake.plans.lake import Lake


def start(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    """Start ``writer`` from checkpoint ``name``, triggering every ``interval``, or with ``availableNow`` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    ).start()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a batch, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
