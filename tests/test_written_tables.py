"""Tests for metrics collected during writes and for tables bucketed by their join keys."""

import logging
import re

import pytest
from factorlake.plans.lake import Lake, write_with_counts
from tests.builders import INF, NAN, day, rows, table

PANEL_SCHEMA = "ticker string, trade_date date, x double, y float"
RECORDS = [
    ("A", day(0), NAN, 1),
    ("A", day(400), -INF, None),
    ("B", day(0), 1, 1),
    ("", day(0)),
    (None, day(0)),
]


def run_and_count_jobs(spark, job_group, action):
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        return action(), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_write_with_counts_triggers_no_extra_spark_jobs(spark, lake, caplog):
    with caplog.at_level(logging.WARNING):
        write_result, job_count = run_and_count_jobs(
            spark,
            "plain",
            lambda: write_with_counts(
                "t", table(PANEL_SCHEMA, RECORDS), lake.root, "ticker"
            ),
        )
    assert (write_result[1:], job_count) == ((5, 4), 1)
    assert "not finite: {'x': 2}" in caplog.text

    store = lake.ticker_store("panel", PANEL_SCHEMA)
    _, baseline_job_count = run_and_count_jobs(
        spark, "uncounted", lambda: store.overwrite(table(PANEL_SCHEMA, RECORDS))
    )
    write_result, job_count = run_and_count_jobs(
        spark,
        "counted",
        lambda: write_with_counts("t", table(PANEL_SCHEMA, RECORDS), store, "ticker"),
    )
    assert (write_result[1:], job_count) == ((5, 4), baseline_job_count)


def test_overwrite_replaces_entire_bucketed_table(spark, tmp_path):
    daily_table = Lake(spark, str(tmp_path / "it's a lake")).daily
    with pytest.raises(FileNotFoundError):
        daily_table.read()
    for records, num_buckets in [
        ([(str(n), day(n)) for n in range(20)], 5),
        ([("1", day(1))], 2),
        ([], 3),
    ]:
        daily_table.overwrite(table("cik string, as_of date", records), num_buckets)
        assert rows(daily_table.read()) == sorted(records)
