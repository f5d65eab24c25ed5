"""Jobs that ingest fetched documents, prices and quotes into the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.config import DEFAULT_FEATURES, FeatureConfig
from factorlake.operators import identifiers, prices
from factorlake.operators.fetches import fetch_outcomes, get_latest_fetches
from factorlake.operators.latest import dedupe_latest
from factorlake.plans.lake import Lake
from factorlake.schemas import INPUT_TABLES
from factorlake.session import materialize
from factorlake.sources.directories import filter_valid_entries, parse_directories
from factorlake.sources.documents import HTTP_OK
from factorlake.sources.inventory import file_inventory, filter_parquet_files
from factorlake.sources.price_files import read_price_closes
from factorlake.sources.shares import read_shares, write_shares
from factorlake.sources.tables import summary_table

# Tickers and CIKs, as a DataFrame of ``request_id, requested`` or a plain list.
Requests = DataFrame | Sequence[str]


def requests_to_df(lake: Lake, requests: Requests) -> DataFrame:
    """Convert ``requests`` to a DataFrame if it is not one already."""
    if isinstance(requests, DataFrame):
        return requests
    rows = [
        {"request_id": request_id, "requested": identifier}
        for request_id, identifier in enumerate(requests)
    ]
    return summary_table(lake.spark, rows, INPUT_TABLES["watchlist"])


def load_directories(lake: Lake, pages: DataFrame) -> DataFrame:
    """Return the valid ticker directory entries, quarantining invalid pages and entries."""
    parsed = materialize(parse_directories(pages))
    lake.quarantine(
        "directories", parsed.filter(F.isnotnull("problem")).drop("ticker", "cik")
    )
    return filter_valid_entries(parsed)


def resolve_requests(
    lake: Lake, requests: Requests, snapshots: DataFrame, pages: DataFrame
) -> DataFrame:
    """Resolve each request to a CIK. Unresolved identifiers are also written to a report."""
    entries = load_directories(lake, pages)
    resolved = identifiers.resolve_identifiers(
        requests_to_df(lake, requests), snapshots, entries
    )
    lake.publish_report(
        "unresolved_identifiers", identifiers.unresolved_identifiers(resolved)
    )
    return resolved


def land_documents(
    lake: Lake,
    requests: Requests,
    fetches: DataFrame,
    snapshots: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Upsert each requested company's latest document into the raw store, and return the fetch outcomes.

    A company without a successful fetch keeps its existing document.
    """
    companies = materialize(
        identifiers.resolved_companies(
            resolve_requests(lake, requests, snapshots, pages)
        )
    )
    requested_fetches = identifiers.select_entities(fetches, companies)
    documents = get_latest_fetches(requested_fetches).withColumn(
        "http_status", F.lit(HTTP_OK)
    )
    lake.raw.replace(documents)
    saved = lake.raw.read().join(documents.select("fetch_id"), "fetch_id", "left_semi")
    return fetch_outcomes(companies, requested_fetches, saved)


def land_prices(
    lake: Lake,
    bars: DataFrame,
    universe: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Replace each requested symbol's price history with its latest download, and return the full table."""
    lake.prices.replace(prices.ingest_prices(bars, universe, config))
    return lake.prices.read()


def load_price_frames(lake: Lake, frames: DataFrame) -> DataFrame:
    """Extract adjusted closes from per-symbol price files, quarantining files without a close column."""
    lake.quarantine("price_frames", prices.frames_without_close(frames))
    return prices.extract_closes(frames)


def land_price_files(
    lake: Lake, folder: str, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Like :func:`land_prices`, but ingest only the closes from per-symbol files, keeping the last row per day."""
    files = read_price_closes(lake.spark, folder)
    lake.quarantine("price_frames", files.rejected)
    closes = prices.clean_price_history(files.closes, config).withColumnRenamed(
        "adj_close", "close_px"
    )
    lake.prices.replace(
        materialize(
            dedupe_latest(closes, prices.BAR_KEY, ["frame_id", "pos"]).to(
                lake.prices.schema
            )
        )
    )
    return lake.prices.read()


def publish_shares(lake: Lake, universe: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Write each universe ticker's current share count to the shares file, and read it back."""
    write_shares(identifiers.resolve_shares(universe, snapshots), lake.shares_path)
    return read_shares(lake.spark, lake.shares_path)


def publish_inventory(
    lake: Lake, root: str, entries: Sequence[str] = ("",)
) -> DataFrame:
    """Report the Parquet files under ``root`` with their row counts, and all other files with a rejection reason."""
    listing = materialize(file_inventory(lake.spark, root, entries))
    lake.publish_report(
        "other_files", listing.filter(F.isnotnull("problem")).drop("row_count")
    )
    return lake.publish_report("parquet_files", filter_parquet_files(listing))
