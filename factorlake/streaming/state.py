"""Streaming state that must be retained indefinitely and is too large for Spark's state store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorlake.sources.store import EntityStore, EntitySelection


@dataclass(frozen=True)
class AppendLog:
    """A merge-on-read log: rows are appended on arrival and deduplicated to their current versions when read.

    Each batch therefore writes only its own rows. ``resolve`` must ignore duplicates, so that replaying a batch
    after a failure is idempotent. Compaction permanently removes a partition's superseded rows.
    """

    store: EntityStore
    resolve: Callable[[DataFrame], DataFrame]

    def add(self, batch_df: DataFrame, date_col: str | None = None) -> EntitySelection:
        """Append a batch and return its entity keys, or its (key, date) pairs if ``date_col`` is given."""
        selection = EntitySelection(batch_df, self.store.key, date_col)
        self.store.append(self.resolve(batch_df))
        self.store.compact(selection, self.resolve)
        return selection

    def current(self, selection: EntitySelection) -> DataFrame:
        return self.resolve(self.store.by_entity(self.store.read(selection)))
