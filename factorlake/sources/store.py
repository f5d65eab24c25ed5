"""A Parquet table that supports replacing the rows of individual companies or tickers."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.functions.columns import quoted
from factorlake.session import (
    is_broadcastable,
    materialize,
    estimate_scan_bytes,
    get_shuffle_partitions,
    limit_task_size,
)
from factorlake.sources.files import HadoopPath, NewFolder
from factorlake.sources.tables import empty_table

# Compact a partition once it contains files from more than this many writes.
MAX_WRITES = 32
# Files below this size are merged when their partition is rewritten. Larger files are worth keeping as is.
LARGE_FILE_BYTES = 128 << 10
# A large partition that grows by this factor is cheaper to rewrite than to diff for new rows.
_REWRITE_GROWTH_THRESHOLD = 1.25
_TARGET_BUCKET_BYTES = 1 << 30
_MAX_PARTITIONS_PER_BUCKET = 25
_PARTITION_COLUMNS = ("year", "bucket")
_ROWS_PER_WITNESS = 32

_Observer = Callable[[DataFrame], DataFrame]


def _noop_observer(rows: DataFrame) -> DataFrame:
    return rows


def _default_bucket_count(rows: DataFrame) -> int:
    """Choose about one bucket per core or per input gigabyte, whichever is more, aligned with the shuffle partitions."""
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_buckets = min(
        max(
            spark.sparkContext.defaultParallelism,
            num_partitions // _MAX_PARTITIONS_PER_BUCKET,
        ),
        num_partitions,
    )
    min_buckets = max(min_buckets, estimate_scan_bytes(rows) // _TARGET_BUCKET_BYTES)
    if min_buckets > num_partitions:
        # Large writes double the shuffle partition count, so the bucket count must align with that too.
        return num_partitions << ((min_buckets - 1) // num_partitions).bit_length()
    return next(
        count
        for count in range(min_buckets, num_partitions + 1)
        if _buckets_align_with_partitions(count, num_partitions)
    )


def _buckets_align_with_partitions(buckets: int, num_partitions: int) -> bool:
    """Return whether a shuffle by key maps each partition to one bucket, or each bucket to one partition."""
    return num_partitions % buckets == 0 or buckets % num_partitions == 0


def _partition_exprs(key: str, count: int, on: str | None) -> dict[str, Column]:
    """Return the partition column expressions. Buckets use the same hash function as Spark's shuffle."""
    bucket = {
        "bucket": F.expr(
            f"concat(string(pmod(hash({quoted(key)}), {count})), '-of-{count}')"
        )
    }
    return {"year": F.zeroifnull(F.year(on))} | bucket if on else bucket


def _partition_path(key: str, count: int, on: str | None) -> Column:
    """Return each row's partition path relative to the table root, such as ``year=2020/bucket=3-of-64``."""
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), value)
            for name, value in _partition_exprs(key, count, on).items()
        ),
    )


def _list_partitions(table: HadoopPath) -> set[str]:
    names = table.names()
    year_partitions = {
        f"{year}/{bucket}"
        for year in names
        if year.startswith("year=")
        for bucket in _list_partitions(table / year)
    }
    return year_partitions | {name for name in names if name.startswith("bucket=")}


def _parse_bucket_count(partitions: Iterable[str]) -> int:
    return int(min(partitions).rpartition("-")[2])


def _list_data_files(partition: HadoopPath) -> list[str]:
    return [name for name in partition.names() if name.endswith(".parquet")]


def _get_file_sizes(partition: HadoopPath) -> dict[str, int]:
    return {
        name: size
        for name, size in partition.sizes().items()
        if name.endswith(".parquet")
    }


def _exceeds_growth_threshold(draft_dir: HadoopPath, existing_dir: HadoopPath) -> bool:
    draft_bytes = sum(_get_file_sizes(draft_dir).values())
    return (
        draft_bytes >= LARGE_FILE_BYTES
        and draft_bytes
        >= _REWRITE_GROWTH_THRESHOLD * sum(_get_file_sizes(existing_dir).values())
    )


def _net_rows(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``_surplus`` as the count in ``added`` minus the count in ``removed``."""
    signed = added.withColumn("_sign", F.lit(1)).union(
        removed.withColumn("_sign", F.lit(-1))
    )
    return (
        signed.groupBy(*added.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus != 0")
    )


def _detect_removals_by_count(
    after: DataFrame, before: DataFrame, place: Column
) -> dict[str, bool]:
    """Map each partition in ``before`` to whether row counts alone prove that ``after`` is missing some of its rows.

    A hash-based sample of rows is counted per hash, and the rest as one group. Identical rows share a group, so a count
    drops only if a row was removed. The converse does not hold: if no count drops, a full comparison is still needed.
    """
    row_hash = F.xxhash64(*map(quoted, before.columns))
    group_cols = place.alias("place"), F.when(
        row_hash % _ROWS_PER_WITNESS == 0, row_hash
    ).alias("witness")
    signed = after.select(*group_cols, F.lit(1).alias("sign")).union(
        before.select(*group_cols, F.lit(-1))
    )
    counts = signed.groupBy("place", "witness").agg(
        F.sum("sign").alias("surplus"), F.min("sign").alias("least")
    )
    return dict(
        counts.filter("least < 0").groupBy("place").agg(F.min("surplus") < 0).collect()
    )


def _replicate_rows(row_counts: DataFrame, times: str) -> DataFrame:
    return row_counts.withColumn(
        "_surplus", F.expr(f"explode(array_repeat(0, int({times})))")
    ).drop("_surplus")


class EntitySelection:
    """The distinct entity keys in ``rows``, computed once and reused across reads and replacements.

    If ``on`` names the date column of a date-partitioned store, only the (key, date) pairs in ``rows`` are selected.
    """

    def __init__(self, rows: DataFrame, key: str, on: str | None = None) -> None:
        self.columns = [key, on] if on else [key]
        self._rows, self._key, self._on = rows, key, on
        self._occupied: dict[int, set[str]] = {}

    @cached_property
    def distinct(self) -> DataFrame:
        """The materialized distinct keys."""
        return materialize(self._rows.select(*self.columns).distinct())

    @cached_property
    def is_broadcast(self) -> bool:
        """Whether the key set is small enough for a broadcast join."""
        return is_broadcastable(self.distinct)

    @cached_property
    def lookup(self) -> DataFrame:
        """The join keys, with a broadcast hint if they are small enough."""
        return F.broadcast(self.distinct) if self.is_broadcast else self.distinct

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the selection."""
        return rows.join(self.lookup, self.columns, "left_semi").select(*rows.columns)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the selection."""
        return rows.join(self.lookup, self.columns, "left_anti").select(*rows.columns)

    def narrow(self, partitions: set[str]) -> set[str]:
        """Prune a store's partitions to those that may contain selected rows."""
        num_buckets = _parse_bucket_count(partitions)
        if num_buckets not in self._occupied:
            paths = (
                self._landmarks()
                .select(_partition_path(self._key, num_buckets, self._on))
                .distinct()
            )
            self._occupied[num_buckets] = {path for (path,) in paths.collect()}
        return {
            name
            for name in partitions
            if (name if self._on else name.split("/")[-1])
            in self._occupied[num_buckets]
        }

    def _landmarks(self) -> DataFrame:
        """Return at least one key for each partition that may contain selected rows."""
        return self.distinct


class EntityDateRanges(EntitySelection):
    """A selection of each entity's inclusive date range, from its earliest to its latest date in ``rows``.

    It needs only one row per entity, so it can still be broadcast when the (key, date) pairs are far too numerous.
    """

    def __init__(self, rows: DataFrame, key: str, on: str) -> None:
        super().__init__(rows, key, on)
        self._covers = (F.col(key) == F.col("_entity")) & F.col(on).between(
            F.col("_first"), F.col("_last")
        )

    @cached_property
    def distinct(self) -> DataFrame:
        grouped = self._rows.groupBy(F.col(self._key).alias("_entity"))
        return materialize(
            grouped.agg(F.min(self._on).alias("_first"), F.max(self._on).alias("_last"))
        )

    def within(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.lookup, self._covers, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.lookup, self._covers, "left_anti")

    def _landmarks(self) -> DataFrame:
        years = self.distinct.select(
            "_entity",
            F.explode(F.sequence(F.year("_first"), F.year("_last"))).alias("_year"),
        )
        return years.select(
            F.col("_entity").alias(self._key),
            F.expr("make_date(_year, 1, 1)").alias(self._on),
        )


class _Journal:
    """A commit log of staged and published changes, numbered consecutively from 1."""

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder

    def note_staged(self, staging_name: str, to_rewrite: set[str]) -> None:
        (self._folder / f"{self._last_change() + 1}.staged").write_json(
            [staging_name, sorted(to_rewrite)]
        )

    def note_rewritten(self) -> None:
        (self._folder / f"{self._last_change()}.rewritten").write_json({})

    def note_published(self) -> None:
        (self._folder / f"{self._last_change()}.published").write_json({})

    def unpublished(self) -> tuple[str, set[str]] | None:
        """Return the pending commit's staging directory and the partitions it has yet to rewrite, or ``None``."""
        commit_id = self._last_change()
        if commit_id == 0 or (self._folder / f"{commit_id}.published").exists():
            return None
        staging_name, to_rewrite = (self._folder / f"{commit_id}.staged").read_json()
        return staging_name, (
            set()
            if (self._folder / f"{commit_id}.rewritten").exists()
            else set(to_rewrite)
        )

    def _last_change(self) -> int:
        def is_missing(commit_id: int) -> bool:
            return not (self._folder / f"{commit_id}.staged").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class EntityStore:
    """A plain Parquet table partitioned by hash bucket of an entity key and, for panel data, by year.

    Directory names such as ``bucket=3-of-64`` encode the bucket count, so a store is always reopened with its original
    count. Changes are written to a staging directory and diffed against the existing data. Insert-only changes are
    applied by moving files into the partition. A partition is rewritten only if it loses rows, is large and grows
    substantially, or needs compaction.

    A job that fails during a rewrite could lose the partition's other entities. To prevent this, the new contents are
    staged and journaled before Spark overwrites the partition with the smallest staged files; the remaining files are
    then moved in. If the commit is interrupted, readers see the staged rows and the next writer completes it.
    Concurrent writers are not supported.

    Args:
        key: The entity key column.
        order: The columns that sort each entity's rows within a file.
        small_entities: Whether every entity is known to be small, as in panel data. If so, a full table that is
            already partitioned by the key is written without another shuffle.
        buckets: The bucket count for a new store. Defaults to about one per core or per gigabyte of input files.
        dated_by: A date column used to also partition the table by year.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: str,
        order: Sequence[str] = (),
        small_entities: bool = False,
        buckets: int | None = None,
        dated_by: str | None = None,
    ) -> None:
        self.path = path
        self.key = key
        self._spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._order = order
        self._root = HadoopPath(spark, path)
        self._journal = _Journal(self._root / "_journal")
        self._small_entities = small_entities
        self._new_buckets = buckets
        self._dated_by = dated_by

    def read(
        self,
        selection: EntitySelection | None = None,
        years: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``selection`` and ``years`` with partition pruning.

        The result is valid until the next write.
        """
        partitions_by_root = {self._root: _list_partitions(self._root)}
        if pending_commit := self._journal.unpublished():
            (append_dir, rewrite_dir), to_rewrite = (
                self._staged(self._root / pending_commit[0]),
                pending_commit[1],
            )
            partitions_by_root[self._root] -= to_rewrite
            partitions_by_root |= {
                append_dir: _list_partitions(append_dir),
                rewrite_dir: _list_partitions(rewrite_dir) & to_rewrite,
            }
        to_scan = set().union(*partitions_by_root.values())
        if years is not None:
            year_prefixes = tuple(f"year={year}/" for year in years)
            to_scan = {name for name in to_scan if name.startswith(year_prefixes)}
        if selection is not None and to_scan:
            to_scan = selection.narrow(to_scan)
        rows = self._scan(
            f"{root}/{name}"
            for root, names in partitions_by_root.items()
            for name in names & to_scan
        )
        return rows if selection is None or not to_scan else selection.within(rows)

    def by_entity(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key if entities are small, so that all per-entity operations share one shuffle."""
        return rows.repartition(self.key) if self._small_entities else rows

    def overwrite(self, rows: DataFrame, observer: _Observer = _noop_observer) -> None:
        """Overwrite the entire table with ``rows``. ``observer`` can observe them within the write tasks."""
        self._write(self._arrange_whole(rows, observer), self._root, "static")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files, without reading or rewriting existing files."""
        partitions = self._settled_partitions()
        output_df = (
            self._arrange(rows, _parse_bucket_count(partitions))
            if partitions
            else self._arrange_whole(rows)
        )
        output_df.write.partitionBy(*_PARTITION_COLUMNS[not self._dated_by :]).mode(
            "append"
        ).parquet(self.path)

    def replace(
        self,
        rows: DataFrame,
        selection: EntitySelection | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace all existing rows of the entities in ``rows``.

        If given, ``selection`` must cover every entity in ``rows``. Any additional entities it covers are deleted. For
        ``gathered``, see :meth:`update`.
        """
        if selection is None and self._root.exists():
            rows = materialize(rows)
        self.update(
            selection or EntitySelection(rows, self.key),
            lambda _existing: rows,
            gathered,
        )

    def merge(self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert ``rows``, using ``resolve`` to deduplicate against existing rows with the same key (and date, if any).

        If the (key, date) pairs are too many to broadcast, ``resolve`` runs on ``rows`` alone first, then again with
        all existing rows in each entity's date range. In a date-partitioned store it must therefore handle each date
        independently and leave already resolved dates unchanged.
        """
        incoming = rows.select(*self.schema.names)
        date_col = self._dated_by
        if date_col is None or is_broadcastable(rows.select(self.key, date_col)):
            self.update(
                EntitySelection(rows, self.key, date_col),
                lambda existing: resolve(existing.unionByName(incoming)),
            )
        else:
            deduped = resolve(incoming)
            self.update(
                EntityDateRanges(rows, self.key, date_col),
                lambda existing: resolve(self.by_entity(existing.unionByName(deduped))),
            )

    def update(
        self,
        selection: EntitySelection,
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Replace the rows that match ``selection`` with the result of applying ``transform`` to them.

        Set ``gathered`` to skip the shuffle when the rows are already clustered by key, for example when read from a
        store with the same layout. Setting it for unclustered rows produces many small files.
        """
        partitions = self._settled_partitions()
        if not partitions:
            # The initial write puts no existing data at risk, so it needs no staging.
            self._write(
                self._arrange_whole(transform(self._scan([])), gathered=gathered),
                self._root,
                "dynamic",
            )
            return
        num_buckets = _parse_bucket_count(partitions)
        # The union widens narrower column types to match the table schema.
        updated = (
            transform(self.read(selection))
            .select(*self.schema.names)
            .union(self._scan([]))
        )

        def stage(staging_dir: HadoopPath) -> set[str]:
            draft_dir, (append_dir, rewrite_dir) = staging_dir / "draft", self._staged(
                staging_dir
            )
            self._write(
                self._arrange_whole(updated, count=num_buckets, gathered=gathered),
                draft_dir,
                "static",
            )
            must_rewrite, insert_only, inserted_rows, new_partitions = self._compare(
                draft_dir, selection, num_buckets
            )
            to_rewrite = must_rewrite | set(
                filter(self._is_crowded, insert_only | new_partitions)
            )
            if to_append := insert_only - to_rewrite:
                append_rows = inserted_rows.filter(
                    _partition_path(self.key, num_buckets, self._dated_by).isin(
                        to_append
                    )
                )
                self._write(
                    self._arrange(append_rows, num_buckets), append_dir, "static"
                )
            if to_rewrite:
                self._write(self._kept(selection, to_rewrite), rewrite_dir, "static")
            for name in _list_partitions(draft_dir) & (to_rewrite | new_partitions):
                (draft_dir / name).rename_to(
                    rewrite_dir / f"{name}/drafted"
                    if name in to_rewrite
                    else append_dir / name
                )
            return to_rewrite

        self._commit(stage)

    def _kept(self, selection: EntitySelection, partitions: set[str]) -> DataFrame:
        """Return the unselected rows of ``partitions``, ready to write. Avoids shuffling rows from large files."""
        retained = selection.outside(
            self._scan(f"{self._root}/{name}" for name in partitions)
        )
        file_sizes = [
            size
            for name in partitions
            for size in _get_file_sizes(self._root / name).values()
        ]
        if not selection.is_broadcast or sum(file_sizes) < LARGE_FILE_BYTES * len(
            file_sizes
        ):
            return self._arrange(retained, _parse_bucket_count(partitions))
        partition_cols = _partition_exprs(
            self.key, _parse_bucket_count(partitions), self._dated_by
        )
        return retained.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, self.key, *self._order
        )

    def _compare(
        self, draft_dir: HadoopPath, selection: EntitySelection, count: int
    ) -> tuple[set[str], set[str], DataFrame, set[str]]:
        """Diff a draft against the existing rows that match ``selection``.

        Returns the partitions to rewrite, the insert-only partitions, their inserted rows, and the partitions new to
        ``selection``. Full rows are shuffled only for partitions not already known to need a rewrite.
        """
        partition_path = _partition_path(self.key, count, self._dated_by)
        draft_partitions = _list_partitions(draft_dir)
        removal_flags = _detect_removals_by_count(
            self._scan(f"{draft_dir}/{name}" for name in draft_partitions),
            self.read(selection),
            partition_path,
        )
        to_rewrite, new_partitions = {
            name for name, has_removals in removal_flags.items() if has_removals
        }, draft_partitions - removal_flags.keys()
        to_rewrite |= {
            name
            for name in removal_flags.keys() - to_rewrite
            if _exceeds_growth_threshold(draft_dir / name, self._root / name)
        }
        if not (to_diff := removal_flags.keys() - to_rewrite):
            return to_rewrite, set(), self._scan([]), new_partitions
        after = self._scan(f"{draft_dir}/{name}" for name in to_diff & draft_partitions)
        before = selection.within(
            self._scan(f"{self._root}/{name}" for name in to_diff)
        )
        diff = materialize(_net_rows(after, before))
        changed_partitions = dict(
            diff.groupBy(partition_path).agg(F.min("_surplus") < 0).collect()
        )
        to_rewrite |= {
            name for name, has_removals in changed_partitions.items() if has_removals
        }
        return (
            to_rewrite,
            changed_partitions.keys() - to_rewrite,
            _replicate_rows(diff, "_surplus"),
            new_partitions,
        )

    def compact(
        self, selection: EntitySelection, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the selected partitions that exceed ``MAX_WRITES``, deduplicating their rows with ``resolve``."""
        partitions = self._settled_partitions()
        if not (
            to_compact := partitions
            and set(filter(self._is_crowded, selection.narrow(partitions)))
        ):
            return

        def stage(staging_dir: HadoopPath) -> set[str]:
            rows = resolve(self._scan(f"{self._root}/{name}" for name in to_compact))
            self._write(
                self._arrange(rows, _parse_bucket_count(partitions)),
                self._staged(staging_dir)[1],
                "static",
            )
            return to_compact

        self._commit(stage)

    def _is_crowded(self, partition: str) -> bool:
        write_ids = {
            re.sub(r"\Apart-[0-9]+-|[.-]c[0-9]{3}\..*", "", name)
            for name in _list_data_files(self._root / partition)
        }
        return len(write_ids) > MAX_WRITES

    def _settled_partitions(self) -> set[str]:
        """Complete any interrupted commit, then return the table's partitions."""
        if pending_commit := self._journal.unpublished():
            self._publish(self._root / pending_commit[0], pending_commit[1])
        return _list_partitions(self._root)

    def _scan(self, directories: Iterable[str]) -> DataFrame:
        if not (paths := sorted(directories)):
            return empty_table(self._spark, self.schema)
        return (
            self._spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _arrange(
        self, rows: DataFrame, count: int, observer: _Observer = _noop_observer
    ) -> DataFrame:
        """Rebalance and sort rows by the partition columns, splitting large partitions across tasks."""
        partition_cols = _partition_exprs(self.key, count, self._dated_by)
        rebalanced = (
            rows.select(*self.schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        return observer(rebalanced).sortWithinPartitions(
            *partition_cols, self.key, *self._order
        )

    def _arrange_whole(
        self,
        rows: DataFrame,
        observer: _Observer = _noop_observer,
        count: int | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Partition and sort a new table or draft. Spark skips the shuffle if rows are already partitioned by key."""
        count = count or self._new_buckets or _default_bucket_count(rows)
        if not (
            self._small_entities
            and _buckets_align_with_partitions(
                count, get_shuffle_partitions(self._spark)
            )
        ):
            return self._arrange(rows, count, observer)
        partition_cols = _partition_exprs(self.key, count, self._dated_by)
        rows = rows.select(*self.schema.names)
        clustered = (rows if gathered else rows.repartition(self.key)).withColumns(
            partition_cols
        )
        return observer(clustered).sortWithinPartitions(
            *partition_cols, self.key, *self._order
        )

    @staticmethod
    def _write(df: DataFrame, folder: HadoopPath, overwrite_mode: str) -> None:
        partition_cols = [name for name in _PARTITION_COLUMNS if name in df.columns]
        writer = df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", overwrite_mode
        )
        with limit_task_size(df.sparkSession, estimate_scan_bytes(df)):
            writer.mode("overwrite").parquet(str(folder))

    @staticmethod
    def _staged(staging_dir: HadoopPath) -> tuple[HadoopPath, HadoopPath]:
        """Return the staging paths for rows to append and for partitions to rewrite."""
        return staging_dir / "rewrites=false", staging_dir / "rewrites=true"

    def _commit(self, stage: Callable[[HadoopPath], set[str]]) -> None:
        """Publish the files that ``stage`` writes to a staging directory. ``stage`` returns the partitions to rewrite."""
        staging_dir = NewFolder(self._spark, self.path, "_staging")
        try:
            to_rewrite = stage(staging_dir)
            self._spare_large_files(staging_dir)
        except Exception:
            staging_dir.discard()
            raise
        if to_rewrite or any(map(_list_partitions, self._staged(staging_dir))):
            self._journal.note_staged(staging_dir.name, to_rewrite)
            self._publish(staging_dir, to_rewrite)
        staging_dir.discard()

    def _spare_large_files(self, staging_dir: HadoopPath) -> None:
        """Restage large files as appends. Each partition's smallest file stays behind to overwrite the old rows."""
        append_dir, rewrite_dir = self._staged(staging_dir)
        for name in _list_partitions(rewrite_dir):
            subdirs = (name, f"{name}/drafted")
            files = [
                (size, f"{subdir}/{file}")
                for subdir in subdirs
                for file, size in _get_file_sizes(rewrite_dir / subdir).items()
            ]
            for size, file in sorted(files)[1:]:
                if size >= LARGE_FILE_BYTES:
                    (rewrite_dir / file).move_into(append_dir / name)

    def _publish(self, staging_dir: HadoopPath, to_rewrite: set[str]) -> None:
        """Apply a staged commit to the table. This operation is idempotent."""
        append_dir, rewrite_dir = self._staged(staging_dir)
        if staged_partitions := _list_partitions(rewrite_dir) & to_rewrite:
            rows = self._scan(f"{rewrite_dir}/{name}" for name in staged_partitions)
            partition_cols = _partition_exprs(
                self.key, _parse_bucket_count(staged_partitions), self._dated_by
            )
            self._write(rows.withColumns(partition_cols), self._root, "dynamic")
        for name in to_rewrite - staged_partitions:
            empty_table(self._spark, self.schema).write.mode("overwrite").parquet(
                f"{self._root}/{name}"
            )
        if to_rewrite:
            # A retry must not overwrite these partitions again, or it would delete the files moved in below.
            self._journal.note_rewritten()
        for name in _list_partitions(append_dir):
            for file in _list_data_files(append_dir / name):
                (append_dir / f"{name}/{file}").move_into(self._root / name)
        self._journal.note_published()


def write_by_entity(
    df: DataFrame, path: str, key: str, order: Sequence[str] = ()
) -> DataFrame:
    """Replace the entities of ``df`` in the store at ``path``, and read the full store back."""
    store = EntityStore(df.sparkSession, path, df.schema, key, order)
    store.replace(df)
    return store.read()
