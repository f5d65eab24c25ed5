"""Tests for landing folders: file pruning, special file names and other file systems. Corrupt files are synthetic."""

import re
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorlake.operators.prices import extract_closes, frames_without_close
from factorlake.plans import fundamentals
from factorlake.sources import price_files
from factorlake.sources.directories import (
    filter_valid_entries,
    parse_directories,
    read_ticker_json,
    read_ticker_text,
)
from factorlake.sources.folders import Folder
from factorlake.sources.foreign_files import read_price_files
from factorlake.sources.inventory import file_inventory
from tests.builders import (
    day,
    make_document,
    pad_cik,
    make_record,
    make_report,
    rows,
    setting,
    table,
)

ASSETS = [make_record("2020-03-31", 5), make_record("2020-06-30", 6, fp="Q2")]


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, pa.Table):
            pq.write_table(content, folder / name)
        else:
            (folder / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
    return str(folder)


def make_unreadable(path):
    """Write a mismatched checksum file so that any Hadoop read of ``path`` fails."""
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(40_000))


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path``. The mount exists only in the session's Hadoop configuration."""
    name = re.sub(r"\W|_", "", tmp_path.name)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./landed", tmp_path.as_uri()
    )
    return f"viewfs://{name}/landed"


@pytest.mark.parametrize("through_mount", [False, True])
def test_files_with_special_names_are_read_or_reported_as_skipped(
    spark, tmp_path, mounted, through_mount
):
    names = [
        "a.txt",
        "B.TXT",
        ".c.txt",
        "_d é.txt",
        "_2024/e.txt",
        "_2024/.x/y/f.txt",
        ".old/_g.txt",
        "_k=1/h.txt",
    ]
    names += ["a+b c/100%.txt", "[i]{j}*?.txt"]
    staging_files = ["_temporary/0/part.txt", "t/.spark-staging-1/part.txt"]
    write_files(
        tmp_path / "in [1]",
        {name: name for name in [*names, *staging_files, "other.csv"]}
        | {"empty.txt": "", "_e.txt": ""},
    )
    folder = Folder(spark, f"{mounted if through_mount else tmp_path}/in [1]", ".txt")
    expected = sorted(
        [
            *((name, name.encode()) for name in names),
            ("empty.txt", b""),
            ("_e.txt", b""),
        ]
    )
    assert rows(folder.contents(), "relative_path", "content") == expected
    assert (
        rows(folder.contents(folder.manifest()), "relative_path", "content") == expected
    )
    assert folder.skipped == staging_files


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert rows(Folder(spark, str(tmp_path)).contents()) == []
    assert rows(file_inventory(spark, str(tmp_path))) == []
    assert [rows(df) for df in price_files.read_price_closes(spark, str(tmp_path))] == [
        [],
        [],
    ]
    with pytest.raises(FileNotFoundError):
        Folder(spark, str(tmp_path / "absent"))


def test_cik_filter_reads_only_matching_file_once(spark, lake, tmp_path, mounted):
    file_size = 3_000_000
    write_files(
        tmp_path / "raw",
        {
            f"{pad_cik(cik)}.json": make_document(cik, Assets=ASSETS).ljust(file_size)
            for cik in (1, 2, 3)
        },
    )
    make_unreadable(tmp_path / "raw" / f"{pad_cik(3)}.json")

    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    lake.bronze.read()
    bytes_before = get_bytes_read()
    outcomes = fundamentals.clean_files(lake, f"{mounted}/raw", ["02"])
    assert file_size <= get_bytes_read() - bytes_before < 1.5 * file_size
    assert rows(outcomes) == [
        (pad_cik(2), "written", 2, date(2020, 3, 31), date(2020, 6, 30))
    ]
    with pytest.raises(Exception, match="Checksum"):
        fundamentals.clean_files(lake, f"{mounted}/raw", ["3"])


def test_reports_outcome_per_requested_cik_and_replaces_only_written_companies(
    lake, tmp_path
):
    bodies = {
        "CIK01.json": make_document(1, Assets=ASSETS),
        "2.json": "",
        "3.json": make_document(9),
        "4.json": make_document(4),
    }
    folder = write_files(
        tmp_path / "raw", bodies | {"ABC.json": make_document(6, Assets=ASSETS)}
    )
    assert rows(
        fundamentals.clean_files(lake, folder, ["5", "ABC", " 1", "", None]), "outcome"
    ) == [("no_file",)]
    assert not (tmp_path / "lake" / "bronze").exists()

    fundamentals.seed_bronze(
        lake,
        table(
            "stored_reports", [make_report(cik, day(0), assets=1) for cik in (1, 2, 4)]
        ),
    )
    outcomes = fundamentals.clean_files(lake, folder, ["1", "001", "2", "3", "4", "6"])
    expected = [
        (1, "written", 2),
        (2, "skipped", 0),
        (3, "skipped", 0),
        (4, "no_rows", 0),
        (6, "no_file", 0),
    ]
    assert rows(outcomes, "cik", "outcome", "row_count") == [
        (pad_cik(cik), *rest) for cik, *rest in expected
    ]
    assert rows(lake.bronze.read(), "cik", "assets") == [
        (pad_cik(1), 5),
        (pad_cik(1), 6),
        (pad_cik(2), 1),
        (pad_cik(4), 1),
    ]
    assert rows(fundamentals.clean_files(lake, folder), "cik", "outcome")[-1] == (
        pad_cik(6),
        "written",
    )


def test_inventory_reports_corrupt_files_but_raises_on_read_errors(
    spark, tmp_path, mounted
):
    valid_table = pa.table({"x": [1, 2]})
    corrupt_bytes = (
        b"PAR1" + bytes(range(200, 240)) + (20).to_bytes(4, "little") + b"PAR1"
    )
    files = {
        "_2024/a": valid_table,
        "bad.parquet": corrupt_bytes,
        "none": valid_table.slice(0, 0),
        "t/_metadata": valid_table,
        "x.csv": "1",
    }
    write_files(tmp_path, files | {"t/_temporary/b": valid_table})
    assert rows(file_inventory(spark, mounted)) == [
        ("_2024/a", 2, None),
        ("bad.parquet", None, "damaged footer"),
        ("none", 0, None),
        ("t/_metadata", None, "summary of other files"),
        ("t/_temporary/b", None, "unfinished"),
        ("x.csv", None, "no footer"),
    ]
    make_unreadable(tmp_path / "_2024" / "a")
    with pytest.raises(Exception, match="Checksum"):
        rows(file_inventory(spark, mounted))


def test_reads_ticker_directories_from_hidden_files(spark, tmp_path):
    names = ["a1", "_b2", ".c3"]
    json_folder = write_files(
        tmp_path / "json",
        {f"{name}.json": '{"0": {"ticker": "A", "cik_str": 1}}' for name in names},
    )
    text_folder = write_files(
        tmp_path / "text", {f"{name}.txt": "a|1\n" for name in names}
    )
    for parsed_df in (
        read_ticker_json(spark, json_folder),
        read_ticker_text(spark, text_folder),
    ):
        assert rows(filter_valid_entries(parsed_df), "directory_id", "ticker") == [
            (1, "A"),
            (2, "A"),
            (3, "A"),
        ]


def test_duplicate_json_key_does_not_affect_validation_of_other_entries():
    members = [
        '{"ticker": "A", "cik_str": 1, "title": "x", "title": "y"}',
        '{"ticker": false, "cik_str": 2}',
    ]
    members += [
        '{"ticker": [], "cik_str": 3}',
        r'"{\"ticker\": \"B\", \"cik_str\": 4}"',
    ]
    members += [
        r'{"ticker": "C\"\\", "cik_str": 5}',
        """ "{'ticker': 'D', 'cik_str': 6}" """,
    ]
    members += ['[{"ticker": "E", "cik_str": 7}]', '{"ticker": "false", "cik_str": 8}']
    body = (
        "{"
        + ", ".join(
            f'"{position}": {member}' for position, member in enumerate(members)
        )
        + "}"
    )
    entries = filter_valid_entries(
        parse_directories(table("ticker_directories", [(1, "json", body)]))
    )
    assert rows(entries, "pos", "ticker") == [(0, "A"), (4, 'C"\\'), (7, "FALSE")]


def make_price_table(dates, *columns):
    return pa.table(
        [dates, *(values for _, values in columns)],
        ["Date", *(name for name, _ in columns)],
    )


def test_spark_reader_prunes_to_close_columns_and_matches_arrow_reader(
    spark, tmp_path, mounted, monkeypatch, capsys
):
    times = pa.array(
        [datetime(1969, 12, 31, 23), None, datetime(2020, 1, 3)], pa.timestamp("ns")
    )
    low = [1.0, float("nan"), None]
    high = [4.0, 5.0, 6.0]
    files = {
        f"S{n}": make_price_table(
            times, (f"('Open', 'S{n}')", low), (f"('Close', 'S{n}')", high)
        )
        for n in range(5)
    }
    files |= {
        ".SPX": make_price_table(times, ("Close", low), ("Volume", high)),
        "ADJ": make_price_table(times, ("Close", low), ("Adj Close", high)),
        "CASE": make_price_table(times, ("CLOSE", high), ("Close", low)),
        "DAYS": make_price_table(times.cast(pa.date32()), ("close `a.b`", [1, 2, 3])),
        "MS": make_price_table(
            times.cast(pa.timestamp("ms", "Asia/Tokyo")),
            ("Close", pa.array(low, pa.float32())),
        ),
        "TWICE": make_price_table(times, ("Close", low), ("Close", high)),
        "HALF": make_price_table(times, ("Close", np.array(high, np.float16))),
        "UNDATED": pa.table({"Close": high}),
        "NO_ROWS": make_price_table(times, ("Close", low)).slice(0, 0),
        "NO_CLOSE": make_price_table(times, ("Open", low)),
        "CUT": b"PAR1 and no more",
        "EMPTY": b"",
    }
    write_files(
        tmp_path, {f"{symbol}.parquet": content for symbol, content in files.items()}
    )
    pq.write_table(
        files["ADJ"], tmp_path / "OLD.parquet", use_deprecated_int96_timestamps=True
    )
    original_scan = price_files._scan

    def scan_and_explain(*args):
        with setting("spark.sql.maxMetadataStringLength", "1000"):
            (scan_df := original_scan(*args)).explain()
        return scan_df

    monkeypatch.setattr(price_files, "_scan", scan_and_explain)
    monkeypatch.setattr(price_files, "NAMES_PER_SCAN", 3)
    monkeypatch.setattr(price_files, "SCANS_PER_JOB", 5)
    closes, rejected = price_files.read_price_closes(spark, mounted)
    frames = read_price_files(spark, str(tmp_path))
    plans = capsys.readouterr().out
    assert rows(closes) == rows(extract_closes(frames))
    assert closes.count() == 14 * 3
    assert rows(rejected.drop("problem")) == rows(
        frames_without_close(frames).drop("problem")
    )
    assert rows(rejected, "file_name") == [
        ("CUT.parquet",),
        ("EMPTY.parquet",),
        ("NO_CLOSE.parquet",),
    ]
    assert plans.count("FileScan parquet") == 8
    assert not re.search("Open|Volume|Python|Arrow", plans)
