"""Resolve tickers to company CIKs and look up shares outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.finance import share_count
from factorlake.functions.identifiers import (
    classify_identifier,
    is_digits,
    normalize_cik,
)
from factorlake.operators.latest import dedupe_latest
from factorlake.session import broadcast_if_small

# Ticker-to-CIK lookup sources, highest precedence first.
SOURCES = ("quote", "json", "text")

_SNAPSHOT_ORDER = ("fetched_at", "quote_id")


def _with_precedence(entries: DataFrame) -> DataFrame:
    """Add a ``hit`` struct whose minimum per ticker is the highest-precedence entry."""
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("kind")).alias("trust")
    return entries.withColumn(
        "hit", F.struct(source_rank, "directory_id", "pos", "kind", "cik")
    )


def _get_snapshot_ciks(snapshots: DataFrame) -> DataFrame:
    """Return the CIK from each ticker's latest snapshot, dropping tickers where it is missing or invalid."""
    quotes = snapshots.select(
        F.upper("ticker").alias("ticker"), *_SNAPSHOT_ORDER, "cik"
    )
    latest = dedupe_latest(quotes, ["ticker"], _SNAPSHOT_ORDER).filter(is_digits("cik"))
    return latest.select(
        "ticker", normalize_cik("cik").alias("cik"), F.lit("quote").alias("kind")
    )


def resolve_identifiers(
    requests: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Resolve each requested ticker or CIK, returning ``request_id, symbol, cik, found_in``.

    Numeric identifiers are treated as CIKs. Others are looked up case-insensitively in the latest quote
    snapshot, then in the directory ``entries``. ``found_in`` is ``unresolved`` if no source matches.
    """
    candidates = _with_precedence(
        entries.unionByName(_get_snapshot_ciks(snapshots), allowMissingColumns=True)
    )
    best_matches = candidates.groupBy(F.col("ticker").alias("symbol")).agg(
        F.min("hit").alias("hit")
    )
    symbols = requests.select("request_id", F.upper("requested").alias("symbol"))
    id_type = classify_identifier("symbol")
    matched = (id_type == "ticker") & F.isnotnull("hit")
    return symbols.join(broadcast_if_small(best_matches), "symbol", "left").select(
        "request_id",
        "symbol",
        F.when(id_type == "cik", normalize_cik("symbol"))
        .when(matched, F.col("hit.cik"))
        .alias("cik"),
        F.when(id_type == "cik", "digits")
        .when(matched, F.col("hit.kind"))
        .otherwise("unresolved")
        .alias("found_in"),
    )


def unresolved_identifiers(resolved: DataFrame) -> DataFrame:
    """Return each unresolved symbol with its request count and first request ID."""
    unresolved = resolved.filter(F.isnull("cik"))
    return unresolved.groupBy("symbol").agg(
        F.count("*").alias("requests"), F.min("request_id").alias("first_request_id")
    )


def resolved_companies(resolved: DataFrame) -> DataFrame:
    """Return the distinct CIKs of the resolved requests."""
    return resolved.select("cik").dropna().distinct()


def companies_requested_by_cik(requests: DataFrame) -> DataFrame:
    """Return the distinct CIKs that were requested directly, ignoring requests by ticker."""
    return (
        requests.filter(is_digits("requested"))
        .select(normalize_cik("requested").alias("cik"))
        .distinct()
    )


def select_entities(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Filter ``df`` to ``companies``, matching on normalized CIK. ``None`` keeps all rows."""
    if companies is None:
        return df
    selected_ciks = broadcast_if_small(
        companies.select(normalize_cik("cik").alias("_chosen"))
    )
    return df.join(selected_ciks, normalize_cik("cik") == F.col("_chosen"), "left_semi")


def find_directory_conflicts(universe: DataFrame, entries: DataFrame) -> DataFrame:
    """Return universe tickers whose CIK mapping is ``unlisted``, ``contradicted`` or ``ambiguous`` in ``entries``."""
    members = universe.select(
        "ticker", normalize_cik("cik").alias("cik"), F.upper("ticker").alias("symbol")
    )
    listings = (
        _with_precedence(entries.withColumnRenamed("ticker", "symbol"))
        .join(members, "symbol", "left_semi")
        .groupBy("symbol")
        .agg(
            F.min("hit")["cik"].alias("first_cik"),
            F.sort_array(F.collect_set("cik")).alias("listed_ciks"),
        )
    )
    conflict_type = (
        F.when(F.isnull("first_cik"), "unlisted")
        .when(F.col("first_cik") != F.col("cik"), "contradicted")
        .when(F.size("listed_ciks") > 1, "ambiguous")
    )
    listed_ciks = F.coalesce("listed_ciks", F.array().cast("array<string>"))
    return (
        members.join(listings, "symbol", "left")
        .select(
            "ticker",
            "cik",
            "first_cik",
            listed_ciks.alias("listed_ciks"),
            conflict_type.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def snapshot_shares(snapshots: DataFrame) -> DataFrame:
    """Return ``ticker, fetched_at, quote_id, shares`` for each snapshot. The share count may be null."""
    shares = share_count("shares_fast", "shares_full", "shares_previous")
    return snapshots.select("ticker", *_SNAPSHOT_ORDER, shares.alias("shares"))


def resolve_shares(universe: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``ticker, shares_outstanding`` for the universe, using only each ticker's latest snapshot."""
    latest = dedupe_latest(snapshot_shares(snapshots), ["ticker"], _SNAPSHOT_ORDER)
    share_counts = latest.select("ticker", F.col("shares").alias("shares_outstanding"))
    return universe.select("ticker").join(share_counts, "ticker", "left")


def universe_shares(universe: DataFrame) -> DataFrame:
    """Return ``ticker, shares_outstanding`` from the universe table. Counts that are not all digits become null."""
    shares = F.when(
        is_digits("shares_outstanding"), F.col("shares_outstanding").try_cast("double")
    )
    return universe.select("ticker", shares.alias("shares_outstanding"))
