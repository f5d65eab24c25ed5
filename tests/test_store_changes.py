"""Tests for the cost of large store updates and the correctness of their fast paths."""

from pathlib import Path

import pytest

from factorlake.sources import store
from factorlake.sources.files import HadoopPath
from factorlake.sources.store import EntityStore, EntityDateRanges
from tests.builders import closes, day, rows

CLOSES_SCHEMA = "ticker string, trade_date date, close_px double"
HISTORY = dict.fromkeys(range(700), 1)


@pytest.fixture
def panel(lake):
    seeded_store = lake.ticker_store("closes", CLOSES_SCHEMA)
    seeded_store.overwrite(closes(A=HISTORY, B=HISTORY))
    return seeded_store


def files(panel, year="*"):
    return set(Path(panel.path).glob(f"year={year}/bucket=*/*.parquet"))


def test_fully_changed_history_skips_row_level_diff(panel, monkeypatch):
    monkeypatch.delattr(store, "_net_rows")
    updated_history = dict.fromkeys(HISTORY, 2)
    panel.replace(closes(A=updated_history))
    assert rows(panel.read()) == rows(closes(A=updated_history, B=HISTORY))


def test_row_level_diff_detects_removed_row_missed_by_count_check(panel, monkeypatch):
    monkeypatch.setattr(store, "_ROWS_PER_WITNESS", 2**62)
    original_2021_files = files(panel, 2021)
    updated_history = HISTORY | {5: 2, 700: 3}
    panel.replace(closes(A=updated_history))
    assert rows(panel.read()) == rows(closes(A=updated_history, B=HISTORY))
    assert original_2021_files < files(panel, 2021)


@pytest.fixture
def large_files(spark, tmp_path, monkeypatch):
    """Return a single-bucket store with three tickers where every file exceeds the large-file threshold."""
    monkeypatch.setattr(store, "LARGE_FILE_BYTES", 1)
    seeded_store = EntityStore(
        spark,
        str(tmp_path),
        CLOSES_SCHEMA,
        "ticker",
        small_entities=True,
        buckets=1,
        dated_by="trade_date",
    )
    seeded_store.overwrite(closes(A=HISTORY, B=HISTORY, C=HISTORY))
    return seeded_store


def test_unchanged_tickers_in_large_files_are_copied_once_without_shuffle(
    large_files, monkeypatch
):
    original_write = EntityStore._write
    copied_row_counts = []

    def count_and_write(df, *args):
        copied_row_counts.append(df.filter("ticker != 'A'").count())
        original_write(df, *args)

    monkeypatch.setattr(EntityStore, "_write", staticmethod(count_and_write))
    monkeypatch.delattr(EntityStore, "_arrange")
    large_files.replace(closes(A={0: 2, 400: 2}))
    assert sum(copied_row_counts) == 2 * len(HISTORY)
    assert rows(large_files.read()) == rows(
        closes(A={0: 2, 400: 2}, B=HISTORY, C=HISTORY)
    )


@pytest.mark.parametrize(
    "moved",
    [None, 0, 1],
    ids=["before_the_note", "before_the_renames", "between_the_renames"],
)
def test_failure_after_overwrite_causes_no_data_loss_or_duplicates(
    spark, large_files, monkeypatch, moved
):
    original_move = HadoopPath.move_into
    published_files = []

    def interrupt(*_):
        raise InterruptedError

    def move_until_interrupted(file, folder):
        if "_staging" not in str(folder):
            if len(published_files) == moved:
                interrupt()
            published_files.append(file)
        original_move(file, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_into", move_until_interrupted)
        if moved is None:
            patch.setattr(store._Journal, "note_rewritten", interrupt)
        large_files.replace(closes(A={0: 2, 400: 2}))
    expected = {"A": {0: 2, 400: 2}, "B": HISTORY, "C": HISTORY}
    assert rows(large_files.read()) == rows(closes(**expected))
    large_files.append(closes(D={0: 3}))
    parquet_df = spark.read.parquet(large_files.path).drop("year", "bucket")
    assert rows(parquet_df) == rows(closes(**expected, D={0: 3}))


def test_date_ranges_cover_min_to_max_date_per_ticker(panel):
    date_ranges = EntityDateRanges(
        closes(A={364: 0, 367: 0}, B={9: 0}), "ticker", "trade_date"
    )
    assert date_ranges.distinct.count() == 2
    expected_keys = [*(("A", day(n)) for n in range(364, 368)), ("B", day(9))]
    assert rows(panel.read(date_ranges), "ticker", "trade_date") == expected_keys
    assert date_ranges.outside(panel.read()).count() == 2 * 700 - 5
