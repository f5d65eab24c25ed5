"""Parsers for ticker-to-CIK directories, stored as JSON objects or as ``symbol|cik`` lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.columns import evaluate_once
from factorlake.functions.identifiers import is_digits, normalize_cik
from factorlake.sources.folders import Folder
from factorlake.sources.json_text import with_parsed_json


def _read_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read every file as one page. The last number in the file name (default 0) determines the page order."""
    sequence_number = F.regexp_extract(
        "relative_path", r"([0-9]+)[^0-9/]*\z", 1
    ).try_cast("bigint")
    files = Folder(spark, path).contents()
    return files.select(
        F.coalesce(sequence_number, F.lit(0)).alias("directory_id"),
        F.lit(kind).alias("kind"),
        F.col("content").cast("string").alias("body"),
    )


def read_ticker_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON ticker files. See :func:`parse_directories` for the output schema."""
    return _validate_entries(_parse_json_entries(_read_pages(spark, path, "json")))


def read_ticker_text(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read delimited ticker files. See :func:`parse_directories` for the output schema."""
    return _validate_entries(_parse_text_entries(_read_pages(spark, path, "text"), sep))


def parse_directories(pages: DataFrame, sep: str = "|") -> DataFrame:
    """Parse pages into one row per entry: ``directory_id, pos, kind, ticker, cik, problem, raw``.

    ``problem`` is null for valid entries. An invalid entry keeps its position and does not stop parsing;
    an unparseable page produces one row with a null ``pos``. ``raw`` holds the invalid input.
    """
    kind = F.col("kind")
    json_entries = _parse_json_entries(pages.filter(kind == "json"))
    return _validate_entries(
        json_entries.unionByName(_parse_text_entries(pages.filter(kind == "text"), sep))
    )


def filter_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid entries from the output of :func:`parse_directories`."""
    return parsed_df.filter(F.isnull("problem")).drop("problem", "raw")


def _explode_items(pages: DataFrame) -> DataFrame:
    """Explode ``items`` into rows. A page with null ``items`` produces one row holding its entire body."""
    return (
        pages.filter("items is null or size(items) > 0")
        .withColumn("unread", F.when(F.isnull("items"), F.col("body")))
        .select(
            "directory_id",
            "kind",
            "unread",
            F.posexplode_outer("items").alias("pos", "item"),
        )
    )


def _parse_json_entries(pages: DataFrame) -> DataFrame:
    """Parse each member of a JSON page separately, so a malformed entry cannot affect validation of the others.

    String members lose their enclosing quotes, so one containing escaped quotes could be mistaken for an object. The
    rare pages with escaped quotes are parsed again with escape sequences removed to identify the actual objects.
    """
    parsed_df = with_parsed_json(pages, F.col("body"), "map<string, string>", "members")
    stripped_values = F.map_values(
        F.from_json(F.regexp_replace("body", r"\\.", ""), "map<string, string>")
    )
    shapes = (
        F.when(F.col("body").rlike(r'\\("|u0022)'), stripped_values)
        .otherwise(F.array())
        .alias("shape")
    )
    items = _explode_items(
        parsed_df.withColumn(
            "items", F.arrays_zip(F.map_values("members").alias("text"), shapes)
        )
    )
    entry_json = F.when(
        F.isnull("item.shape") | F.col("item.shape").contains('"'), F.col("item.text")
    )
    entry = F.from_json(
        entry_json, "ticker variant, cik_str string", {"allowSingleQuotes": "false"}
    )
    ticker = F.expr(
        "if(schema_of_variant(entry.ticker) = 'STRING', string(entry.ticker), null)"
    )
    fields = {
        "ticker": ticker,
        "cik_str": F.col("entry.cik_str"),
        "item": F.col("item.text"),
    }
    return (
        items.withColumn("entry", evaluate_once(entry))
        .withColumns(fields)
        .drop("entry")
    )


def _parse_text_entries(pages: DataFrame, sep: str) -> DataFrame:
    lines = F.split(F.regexp_replace("body", r"\r?\n\z", ""), r"\r?\n")
    fields = F.split("item", re.escape(sep), 2)
    items = _explode_items(pages.withColumn("items", lines))
    return items.withColumns({"ticker": F.get(fields, 0), "cik_str": F.get(fields, 1)})


def _validate_entries(entries: DataFrame) -> DataFrame:
    rejection_reason = (
        F.when(F.isnull("pos"), "unreadable_page")
        .when(F.expr("coalesce(ticker, '') = ''"), "no_ticker")
        .when(F.isnull("cik_str") | ~is_digits("cik_str"), "no_cik")
    )
    return entries.select(
        "directory_id",
        "pos",
        "kind",
        F.upper("ticker").alias("ticker"),
        normalize_cik("cik_str").alias("cik"),
        rejection_reason.alias("problem"),
        F.when(rejection_reason.isNotNull(), F.coalesce("item", "unread")).alias("raw"),
    )
