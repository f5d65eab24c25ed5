"""Tests that the incremental feature table matches a full rebuild after each batch."""

from dataclasses import replace
from pathlib import Path

import pytest

from factorlake import schemas
from factorlake.config import FeatureConfig
from factorlake.operators.features import build_features
from factorlake.operators.identifiers import universe_shares
from factorlake.operators.reports import build_silver_rows
from factorlake.plans.feature_days import IncrementalFeatureTable, IncompleteBatchError
from factorlake.sources.store import EntityStore
from factorlake.sources.tables import read_stream
from factorlake.streaming.market import append_features
from tests.builders import NAN, make_bar, day, make_report, rows, table
from tests.comparison import assert_same_rows

CONFIG = FeatureConfig(
    benchmark="M", report_lag_days=0, extend_tail=True, growth_periods=5, horizon=2
)


@pytest.fixture
def growing(lake):
    """Build a feature table for two companies reporting daily from late 2019. CIK 2 has zero equity on days 4 and 5."""
    universe = table(
        "universe", [("A", "1", "10"), ("A.B", "1", "NA"), ("B", "2", "30")]
    )
    reports = [
        make_report(
            cik,
            day(n),
            equity=0 if cik == 2 and n in (4, 5) else 1,
            revenue=100 + n * n,
        )
        for cik in (1, 2)
        for n in range(-10, 30)
    ]
    silver = build_silver_rows(table("stored_reports", reports))
    return IncrementalFeatureTable(
        replace(lake, buckets=1),
        silver,
        universe,
        universe_shares(universe),
        CONFIG,
        slack=1,
    )


def bars(**days):
    return [
        make_bar(ticker.replace("_", "."), n, 50 + n * 7 % 11 + len(ticker))
        for ticker in days
        for n in days[ticker]
    ]


def assert_matches_full_rebuild(feature_table, ingested_bars):
    latest_bars = {(row["ticker"], row["trade_date"]): row for row in ingested_bars}
    panel = table("price_bars", latest_bars.values()).replace(NAN, None)
    expected = build_features(
        feature_table.silver,
        panel,
        feature_table.universe,
        feature_table.shares,
        CONFIG,
    )
    assert_same_rows(
        feature_table.store.read().drop("added_in", "labelled_in"), expected
    )


def test_append_handles_new_late_and_corrected_bars_and_late_benchmark(growing):
    batches = [
        bars(
            A=[n for n in range(-10, 14) if n != -4],
            B=range(12),
            M=[n for n in range(-8, 10) if n != -6],
        ),
        [*bars(A=[-4], A_B=[3, 3], UNLISTED=[1]), make_bar("B", 10, NAN)],
        bars(M=[-6, 15]),
    ]
    for batch_id, batch in enumerate(batches):
        result = growing.append(table("price_bars", batch), batch_id)
        assert_matches_full_rebuild(growing, sum(batches[: batch_id + 1], []))
    assert result[1:] == (24 + 10 + 1, 3)
    audit_rows = rows(
        result.table.filter("ticker = 'A'"), "trade_date", "added_in", "labelled_in"
    )
    batch_ids_by_date = {row[0]: row[1:] for row in audit_rows}
    assert [batch_ids_by_date[day(n)] for n in (-10, -5, -4, 7, 8, 12)] == [
        (0, None),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 2),
        (0, None),
    ]

    rows_before_replay = rows(result.table)
    assert (
        rows(growing.append(table("price_bars", batches[0]), 0).table)
        == rows_before_replay
    )


def test_append_skips_old_partitions_and_recovers_from_interrupted_batch(
    growing, monkeypatch
):
    first_batch = bars(A=range(-10, 12), M=range(-10, 12))
    second_batch = bars(A=[12], M=[12])
    growing.append(table("price_bars", first_batch), 0)
    old_files = {
        file: file.read_bytes()
        for file in Path(growing.store.path).glob("year=2019/*/*.parquet")
    }
    assert old_files
    # Corrupt the previous year's partition while the batch is applied, so any attempt to read it fails.
    for file in old_files:
        file.write_bytes(b"unreadable")
    original_replace = EntityStore.replace

    def fail_on_benchmark_write(store, *args):
        if store.path.endswith("benchmark"):
            raise InterruptedError
        original_replace(store, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EntityStore, "replace", fail_on_benchmark_write)
        growing.append(table("price_bars", second_batch), 1)
    with pytest.raises(IncompleteBatchError, match="Delivery 1"):
        growing.append(table("price_bars"), 2)
    assert growing.append(table("price_bars", second_batch), 1)[1:] == (23, 1)
    for file, content in old_files.items():
        file.write_bytes(content)
    assert_matches_full_rebuild(growing, first_batch + second_batch)
    assert rows(growing._tails.read().selectExpr("row_count", "size(recent)")) == [
        (23, 6)
    ]


def test_streaming_append_matches_full_rebuild_after_empty_batch(
    spark, growing, tmp_path
):
    ingested_bars = bars(A=range(8), M=range(8))
    for batch in ([], ingested_bars):
        table("price_bars", batch).write.mode("append").parquet(str(tmp_path / "inbox"))
        append_features(
            growing, read_stream(spark, str(tmp_path / "inbox"), schemas.BARS)
        ).awaitTermination()
    assert_matches_full_rebuild(growing, ingested_bars)
