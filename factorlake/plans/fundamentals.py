"""Jobs that build the bronze store from fetched documents, and the silver table from bronze."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.config import CONCEPTS, TAG_MAP, Concept
from factorlake.operators import facts, reports
from factorlake.operators.cleaning import UnusableInputError
from factorlake.operators.fetches import (
    FETCH_ORDER,
    drop_usable_bodies,
    is_usable,
    rejected_documents,
    validate_latest_single_pass,
    validate_latest_fetches,
)
from factorlake.operators.identifiers import (
    companies_requested_by_cik,
    resolved_companies,
    select_entities,
)
from factorlake.operators.quantiles import winsorize
from factorlake.operators.tables import count_rows_per_group, sort_panel
from factorlake.plans.lake import Lake, WriteResult, write_with_counts
from factorlake.plans.landing import Requests, requests_to_df, resolve_requests
from factorlake.session import materialize, estimate_scan_bytes, limit_task_size
from factorlake.sources.documents import (
    parse_documents,
    read_company_facts,
    read_document_files,
)
from factorlake.sources.files import HadoopPath
from factorlake.sources.store import EntitySelection
from factorlake.sources.tables import read_table, read_table_or_empty

log = logging.getLogger(__name__)


def load_documents(
    lake: Lake, fetches: DataFrame, tag_map: Sequence[Concept] | None = None
) -> DataFrame:
    """Return each company's latest fetch with its ``facts``, quarantining invalid documents with the reason.

    Bodies are parsed once for both outputs. Facts are filtered to us-gaap, and to the tags in ``tag_map`` if given.
    """
    filter_facts = (
        facts.keep_taxonomy
        if tag_map is None
        else partial(facts.keep_mapped_tags, tag_map=tag_map)
    )
    validated = materialize(validate_latest_fetches(fetches, filter_facts))
    lake.quarantine("documents", rejected_documents(validated))
    return validated.filter(is_usable()).select("cik", *FETCH_ORDER, "facts")


def seed_bronze(lake: Lake, historical_reports: DataFrame) -> None:
    """Seed the bronze store from reports whose source documents are gone. Any fetched document supersedes them."""
    lake.bronze.overwrite(
        reports.build_silver_rows(historical_reports).to(lake.bronze.schema)
    )


def build_bronze(
    lake: Lake,
    fetches: DataFrame,
    companies: DataFrame | None = None,
    tag_map: Sequence[Concept] = TAG_MAP,
    scope: facts.TagScope = "company",
) -> DataFrame:
    """Rebuild the bronze store for ``companies`` (default: all) and return the new rows.

    A company whose document yields no rows keeps its existing rows.
    """
    with limit_task_size(fetches.sparkSession, estimate_scan_bytes(fetches)):
        documents = load_documents(lake, select_entities(fetches, companies), tag_map)
        rows = materialize(facts.build_bronze_rows(documents, tag_map, scope))
    lake.bronze.replace(rows)
    lake.publish_report("bronze_rows_per_company", count_rows_per_group(rows, "cik"))
    return rows


def clean_files(
    lake: Lake,
    folder: str,
    ciks: Requests | None = None,
    tag_map: Sequence[Concept] = TAG_MAP,
) -> DataFrame:
    """Rebuild the bronze store for ``ciks`` (default: all) from a folder of documents.

    Files are selected by name and opened once; unselected files need not be readable. Returns each company's
    ``outcome``: ``no_file``, ``skipped`` (see the quarantine), ``no_rows`` or ``written``, with the count and period
    range of the rows written. A company's existing rows are replaced only when the outcome is ``written``.
    """
    companies = (
        None
        if ciks is None
        else materialize(companies_requested_by_cik(requests_to_df(lake, ciks)))
    )
    filter_facts = partial(facts.keep_mapped_tags, tag_map=tag_map)
    validated = validate_latest_single_pass(
        read_company_facts(lake.spark, folder, companies), filter_facts
    )
    lake.quarantine("documents", rejected_documents(validated))
    rows = materialize(
        facts.build_bronze_rows(
            validated.filter(is_usable()).select("cik", *FETCH_ORDER, "facts"), tag_map
        )
    )
    updated_ciks = EntitySelection(rows, "cik")
    if not rows.isEmpty():
        lake.bronze.replace(rows, updated_ciks)

    agg_exprs = F.count("*").alias("row_count"), F.min("period_end").alias(
        "first_period"
    )
    stats = (
        lake.bronze.read(updated_ciks)
        .groupBy("cik")
        .agg(*agg_exprs, F.max("period_end").alias("last_period"))
    )
    statuses = validated.select("cik", "verdict")
    outcome = (
        F.when(F.isnull("verdict"), "no_file")
        .when(~is_usable(), "skipped")
        .when(F.isnull("row_count"), "no_rows")
        .otherwise("written")
    )
    joined = (
        statuses if companies is None else companies.join(statuses, "cik", "left")
    ).join(stats, "cik", "left")
    outcomes = joined.select(
        "cik", outcome.alias("outcome"), *stats.columns[1:]
    ).fillna(0, "row_count")
    return lake.publish_report("cleaned_files", outcomes)


def build_bronze_from_files(
    lake: Lake, folder: str, tag_map: Sequence[Concept] = TAG_MAP
) -> DataFrame:
    """Build bronze rows separately for each ``.json`` file in a folder, using the CIK in the document body.

    No file is dropped silently: each is quarantined with the reason or reported with its row count, even if 0.
    """
    parsed = parse_documents(
        read_document_files(lake.spark, folder).drop("modified_at")
    )
    validated = materialize(facts.keep_mapped_tags(drop_usable_bodies(parsed), tag_map))
    lake.quarantine(
        "document_files",
        validated.filter(~is_usable()).select("file_name", "verdict", "body"),
    )
    documents = validated.filter(is_usable()).select("file_name", "cik", "facts")
    lake.bronze_by_file.overwrite(facts.build_bronze_rows(documents, tag_map))
    rows = lake.bronze_by_file.read()
    row_counts = documents.drop("facts").join(
        count_rows_per_group(rows, "file_name"), "file_name", "left"
    )
    lake.publish_report("bronze_rows_per_file", row_counts.fillna(0))
    return rows


def refresh_bronze(lake: Lake, fetches: DataFrame, ciks: Requests) -> DataFrame:
    """Run :func:`build_bronze` for the given CIKs and return those whose rows were replaced."""
    return (
        build_bronze(
            lake, fetches, companies_requested_by_cik(requests_to_df(lake, ciks))
        )
        .select("cik")
        .distinct()
    )


def winsorize_reports(silver: DataFrame) -> DataFrame:
    """Clip each concept to its 1st and 99th percentile among all reports of the same fiscal period."""
    return winsorize(silver, CONCEPTS, ["fy", "fp"])


def build_silver(
    lake: Lake,
    bronze: DataFrame,
    companies: DataFrame | None = None,
    daily: bool = False,
    clip_outliers: bool = False,
) -> WriteResult:
    """Overwrite the silver table with the typed, sorted bronze rows of ``companies`` (default: all).

    With ``daily``, write a row per calendar day instead of per report. If there are no rows to write,
    the table is left unchanged.
    """
    rows = reports.build_silver_rows(select_entities(bronze, companies))
    is_empty = rows.isEmpty()
    if clip_outliers:
        rows = winsorize_reports(rows)
    table = (
        reports.daily_silver(rows) if daily else sort_panel(rows, reports.REPORT_KEY)
    )
    if is_empty:
        log.warning("No bronze rows match, so the silver table is left alone.")
        return WriteResult(table, 0, 0)
    return write_with_counts("silver", table, lake.silver_path, "cik")


def read_silver(lake: Lake) -> DataFrame:
    """Read the report-grain silver table, or an empty DataFrame if it is missing. Raises if it has daily grain."""
    if not HadoopPath(lake.spark, lake.silver_path).exists():
        return read_table_or_empty(lake.spark, lake.silver_path, schemas.REPORTS)
    silver = read_table(lake.spark, lake.silver_path)
    if "period_end" not in silver.columns:
        raise UnusableInputError(
            "The silver table was last built by day. Build it again by report."
        )
    return silver


def build_silver_subset(
    lake: Lake,
    bronze: DataFrame,
    requests: Requests,
    snapshots: DataFrame,
    pages: DataFrame,
) -> WriteResult:
    """Run :func:`build_silver` for the companies requested by ticker or CIK."""
    return build_silver(
        lake,
        bronze,
        resolved_companies(resolve_requests(lake, requests, snapshots, pages)),
    )
