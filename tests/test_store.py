"""Tests for replacing individual entities in a bucketed Parquet table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorlake import schemas
from factorlake.operators.prices import newest_bars
from factorlake.sources.files import HadoopPath
from factorlake.sources.store import EntityStore, EntitySelection, write_by_entity
from tests.builders import make_bar, day, rows, setting, table

SCHEMA = "name string, amount int"
INITIAL_ROWS = [(f"e{i}", i) for i in range(12)]


def list_data_files(store):
    return set(Path(store.path).glob("bucket=*/*.parquet"))


@pytest.fixture(params=[False, True], ids=["any_entities", "small_entities"])
def store(request, spark, tmp_path):
    seeded_store = EntityStore(
        spark, str(tmp_path / "store"), SCHEMA, "name", small_entities=request.param
    )
    seeded_store.replace(table(SCHEMA, INITIAL_ROWS))
    return seeded_store


def test_new_store_is_empty(spark, tmp_path):
    assert rows(EntityStore(spark, str(tmp_path / "none"), SCHEMA, "name").read()) == []


def test_replace_rewrites_only_affected_bucket(store):
    files_before = list_data_files(store)
    store.replace(table(SCHEMA, [("e0", 5), ("e0", 5)]))
    assert rows(store.read()) == sorted([("e0", 5), ("e0", 5), *INITIAL_ROWS[1:]])
    assert len({path.parent for path in files_before ^ list_data_files(store)}) == 1


def test_replace_with_empty_input_is_noop(store):
    files_before = list_data_files(store)
    store.replace(table(SCHEMA))
    assert list_data_files(store) == files_before


def test_replace_deletes_entities_even_if_buckets_become_empty(store):
    store.replace(
        table(SCHEMA, [("e1", 100)]),
        EntitySelection(table(SCHEMA, INITIAL_ROWS), "name"),
    )
    assert rows(store.read()) == [("e1", 100)]
    store.replace(table(SCHEMA), EntitySelection(table(SCHEMA, INITIAL_ROWS), "name"))
    assert rows(store.read()) == []


def test_read_with_entity_selection_prunes_buckets(store):
    selected_df = store.read(EntitySelection(table(SCHEMA, [INITIAL_ROWS[3]]), "name"))
    assert rows(selected_df) == [INITIAL_ROWS[3]]
    assert len(selected_df.inputFiles()) == 1


def test_merge_uses_custom_conflict_resolver(store):
    updates_df = table(SCHEMA, [("e2", 1), ("e3", 9), ("new", 0)])
    store.merge(updates_df, lambda df: df.groupBy("name").max().toDF(*df.columns))
    assert dict(rows(store.read())) == dict(INITIAL_ROWS) | {"e3": 9, "new": 0}


def test_reopened_store_keeps_bucket_count_and_is_readable_as_plain_parquet(
    spark, store
):
    EntityStore(spark, store.path, SCHEMA, "name", buckets=7).replace(
        table(SCHEMA, [("e0", 50)])
    )
    assert rows(spark.read.parquet(store.path), "name", "amount") == sorted(
        [("e0", 50), *INITIAL_ROWS[1:]]
    )


def test_overwrite_removes_all_existing_rows(store):
    store.replace(table(SCHEMA, [("e0", 50)]))
    store.overwrite(table(SCHEMA, [("only", 1)]))
    assert rows(write_by_entity(table(SCHEMA, [("more", 2)]), store.path, "name")) == [
        ("more", 2),
        ("only", 1),
    ]


def test_interrupted_commit_recovers_without_data_loss(spark, store, monkeypatch):
    original_write = EntityStore._write

    def fail_after_deleting_old_files(bucketed, folder, overwrite_mode):
        if overwrite_mode != "dynamic":
            return original_write(bucketed, folder, overwrite_mode)
        for path in Path(store.path, f"bucket={bucketed.first().bucket}").glob(
            "*.parquet"
        ):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            EntityStore, "_write", staticmethod(fail_after_deleting_old_files)
        )
        store.replace(table(SCHEMA, [("e0", 50)]))
    reopened_store = EntityStore(spark, store.path, SCHEMA, "name")
    assert rows(reopened_store.read()) == sorted([("e0", 50), *INITIAL_ROWS[1:]])
    reopened_store.append(table(SCHEMA, [("e0", 51)]))
    assert rows(spark.read.parquet(store.path), "name", "amount") == sorted(
        [("e0", 50), ("e0", 51), *INITIAL_ROWS[1:]]
    )


def test_staging_failure_leaves_store_unchanged(spark, store):
    failing_df = spark.range(1).selectExpr("'e0' as name", "int(1 / id) as amount")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(failing_df)
    assert rows(store.read()) == sorted(INITIAL_ROWS)


def test_replace_with_identical_rows_is_noop(store):
    files_before = list_data_files(store)
    store.replace(table(SCHEMA, INITIAL_ROWS))
    assert list_data_files(store) == files_before


def test_large_partition_is_rewritten_by_multiple_tasks(spark, tmp_path):
    large_store = EntityStore(
        spark, str(tmp_path), SCHEMA, "name", small_entities=True, buckets=1
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        large_store.overwrite(
            spark.range(50_000).selectExpr("string(id) as name", "int(id) as amount")
        )
    with setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        large_store.replace(table(SCHEMA, [("7", -1)]))
    assert len(list_data_files(large_store)) > 1
    assert large_store.read().count() == 50_000
    assert not list(tmp_path.glob("_staging*"))


class TestPanels:
    @pytest.fixture
    def panel(self, lake):
        bar_store = lake.ticker_store("bars", schemas.BARS)
        bar_store.overwrite(
            table(
                "price_bars",
                [make_bar(ticker, n, 1) for ticker in "ABCDEF" for n in (0, 400, 401)],
            )
        )
        return bar_store

    @staticmethod
    def files(panel):
        return set(Path(panel.path).glob("year=*/bucket=*/*.parquet"))

    def test_new_date_is_appended_in_one_write_without_rewriting_files(
        self, panel, monkeypatch
    ):
        files_before = self.files(panel)
        original_write = EntityStore._write
        write_calls = []
        monkeypatch.setattr(
            EntityStore,
            "_write",
            staticmethod(lambda *args: write_calls.append(original_write(*args))),
        )
        panel.merge(
            table("price_bars", [make_bar(ticker, 402, 2) for ticker in "ABCDEF"]),
            newest_bars,
        )
        assert files_before < self.files(panel)
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in self.files(panel) - files_before
            )
            == 6
        )
        assert (len(write_calls), panel.read().count()) == (1, 24)

    def test_updated_bar_rewrites_one_year_bucket_partition(self, panel):
        files_before = self.files(panel)
        panel.merge(table("price_bars", [make_bar("A", 400, 9, hours=1)]), newest_bars)
        (changed_partition,) = {
            path.parent for path in files_before ^ self.files(panel)
        }
        assert changed_partition.parent.name == "year=2021"
        assert rows(panel.read().filter("close_px != 1"), "ticker", "trade_date") == [
            ("A", day(400))
        ]
        assert panel.read().count() == 18

    def test_interrupted_renames_cause_no_data_loss_or_duplicates(
        self, panel, monkeypatch
    ):
        original_move = HadoopPath.move_into
        updates_df = table(
            "price_bars", [make_bar(ticker, 800, 2) for ticker in "ABCDEF"]
        )

        def fail_after_first_move(file, folder):
            original_move(file, folder)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopPath, "move_into", fail_after_first_move)
            panel.merge(updates_df, newest_bars)
        assert panel.read().count() == 24
        panel.merge(updates_df, newest_bars)
        assert sum(pq.read_metadata(path).num_rows for path in self.files(panel)) == 24

    def test_compacts_only_partitions_with_appended_data(self, panel, monkeypatch):
        monkeypatch.setattr("factorlake.sources.store.MAX_WRITES", 1)
        files_before = self.files(panel)
        updates_df = table("price_bars", [make_bar("A", 0, 9, hours=1)])
        panel.append(updates_df)
        panel.compact(EntitySelection(panel.read(), "ticker"), newest_bars)
        assert len({path.parent for path in files_before ^ self.files(panel)}) == 1
        assert panel.read().count() == 18
