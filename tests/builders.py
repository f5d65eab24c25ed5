"""Test data builders. All companies, tickers and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorlake import schemas

NAN = float("nan")
INF = float("inf")


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2020."""
    return date(2020, 1, 1) + timedelta(days=offset)


def utc_timestamp(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after the start of 2020."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(
    schema: str, records: Iterable[Sequence[Any] | dict[str, Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a record are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.INPUT_TABLES.get(schema, schema))
    )
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(
    schema: str, records: Iterable[Sequence[Any] | dict[str, Any]] = ()
) -> DataFrame:
    """Build a DataFrame via :func:`make_arrow_table`. ``schema`` is a DDL string or an input table name."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, records))


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = (df.select(*cols) if cols else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def column(df: DataFrame, name: str, *order: str) -> list[Any]:
    """Collect the values of column ``name``, sorted by the ``order`` columns."""
    return [row[-1] for row in rows(df, *order, name)]


def make_record(
    end: str | None,
    val: float | None,
    fy: int | None = 2020,
    fp: str | None = "Q1",
    **extra: Any,
) -> dict:
    """Build a single fact record for a company facts document."""
    return {"end": end, "val": val, "fy": fy, "fp": fp, **extra}


def make_document(cik: int | str, **tags: list[dict] | dict[str, list[dict]]) -> str:
    """Build a company facts JSON document. Each tag maps to a list of USD records, or to lists keyed by unit."""
    units = {
        tag: {"units": {"USD": facts} if isinstance(facts, list) else facts}
        for tag, facts in tags.items()
    }
    return json.dumps(
        {"cik": cik, "entityName": "Test company", "facts": {"us-gaap": units}}
    )


def make_fetch(
    fetch_id: int,
    cik: int | str,
    body: str | None,
    hours: float = 0,
    status: int | None = 200,
) -> tuple:
    """Build a row of the document fetch log."""
    return fetch_id, str(cik), utc_timestamp(hours), status, body


def make_report(
    cik: int | str,
    period_end: date,
    fy: int = 2020,
    fp: str = "Q1",
    **amounts: float | None,
) -> dict:
    """Build a row of the bronze table."""
    return {"cik": str(cik), "period_end": period_end, "fy": fy, "fp": fp, **amounts}


def make_bar(ticker: str, offset: int, close: float | None, hours: float = 0) -> dict:
    """Build a raw price bar record."""
    return {
        "ticker": ticker,
        "trade_date": day(offset),
        "close_px": close,
        "fetched_at": utc_timestamp(hours),
    }


def closes(**series: dict[int, float | None]) -> DataFrame:
    """Build a price panel from each ticker's closing prices, keyed by day offset."""
    records = [
        (ticker, day(n), close)
        for ticker, by_day in series.items()
        for n, close in by_day.items()
    ]
    return table("ticker string, trade_date date, close_px double", records)


def pad_cik(cik: int) -> str:
    return f"{cik:010d}"


@contextmanager
def setting(key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the active Spark session."""
    conf = SparkSession.active().conf
    original_value = conf.get(key)
    conf.set(key, value)
    try:
        yield
    finally:
        conf.set(key, original_value)
