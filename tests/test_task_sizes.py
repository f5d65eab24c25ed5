"""Tests that store sort and write tasks stay small regardless of the session's partition size settings."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorlake import session
from factorlake.plans.fundamentals import build_bronze
from factorlake.sources.store import EntityStore
from factorlake.sources.tables import write_table
from tests.builders import column, make_document, make_fetch, make_record, table

ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LARGE_TASK_CONF = {
    ADVISORY_SIZE_KEY: "1g",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_panel_write_is_not_coalesced_into_single_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 16 << 10)
    panel = EntityStore(
        spark, str(tmp_path), "name string", "name", small_entities=True, buckets=1
    )
    with session.with_settings(spark, LARGE_TASK_CONF):
        panel.overwrite(spark.range(50_000).selectExpr("string(id) as name"))
        assert spark.conf.get(ADVISORY_SIZE_KEY) == "1g"
    assert len(
        list(Path(panel.path).glob("bucket=*/*.parquet"))
    ) == session.get_shuffle_partitions(spark)
    assert panel.read().count() == 50_000


@pytest.mark.parametrize(
    "initial", [{}, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4"}]
)
def test_larger_panel_increases_write_task_count_not_task_size(
    spark, tmp_path, monkeypatch, initial
):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 256 << 10)
    max_rows_per_file = []
    original_shuffle_partitions = session.get_shuffle_partitions(spark)
    for num_rows in (10_000, 60_000):
        names_df = write_table(
            spark.range(num_rows).selectExpr("md5(string(id)) as name"),
            str(tmp_path / f"names-{num_rows}"),
        )
        panel = EntityStore(
            spark,
            str(tmp_path / str(num_rows)),
            "name string",
            "name",
            small_entities=True,
            buckets=1,
        )
        with session.with_settings(spark, LARGE_TASK_CONF | initial):
            panel.overwrite(names_df)
        rows_per_file = [
            pq.read_metadata(file).num_rows
            for file in Path(panel.path).glob("bucket=*/*.parquet")
        ]
        assert sum(rows_per_file) == num_rows
        max_rows_per_file.append(max(rows_per_file))
    assert max_rows_per_file[1] < 1.5 * max_rows_per_file[0]
    assert session.get_shuffle_partitions(spark) == original_shuffle_partitions


def test_document_facts_are_sorted_by_multiple_tasks(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 16 << 10)
    ciks = list(range(1, 1001))
    fetches = [
        make_fetch(
            cik, cik, make_document(cik, Assets=[make_record("2020-03-31", cik)])
        )
        for cik in ciks
    ]
    fetches_df = write_table(
        table("fact_documents", fetches), str(tmp_path / "fetches")
    )
    with session.with_settings(
        spark, LARGE_TASK_CONF | {"spark.sql.shuffle.partitions": "1"}
    ):
        reports_df = build_bronze(lake, fetches_df)
    assert column(reports_df, "assets") == ciks
    assert (
        max(column(reports_df.groupBy(F.spark_partition_id()).count(), "count"))
        < len(ciks) / 2
    )
