"""Select and validate each company's latest document from the fetch log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.identifiers import normalize_cik
from factorlake.operators.latest import dedupe_latest
from factorlake.session import broadcast_if_small, is_broadcastable, materialize
from factorlake.sources.documents import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    parse_documents,
    record_count,
)

FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id, cik, fetched_at, body`` for fetches with an HTTP 200 response."""
    successful = fetches.filter(F.col("http_status") == HTTP_OK)
    return successful.select(
        "fetch_id", normalize_cik("cik").alias("cik"), "fetched_at", "body"
    )


def _get_latest_fetch_ids(successful: DataFrame) -> DataFrame:
    """Return the latest ``fetch_id`` per company, using only the key and ordering columns."""
    latest = dedupe_latest(successful.select("cik", *FETCH_ORDER), ["cik"], FETCH_ORDER)
    return latest.select("fetch_id")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each company's latest successful fetch, without validating its body."""
    successful = filter_successful_fetches(fetches)
    return successful.join(
        broadcast_if_small(_get_latest_fetch_ids(successful)), "fetch_id", "left_semi"
    )


def validate_latest_fetches(
    fetches: DataFrame, prune: Callable[[DataFrame], DataFrame] = lambda parsed: parsed
) -> DataFrame:
    """Return :func:`get_latest_fetches` rows with ``facts`` and ``verdict``, keeping ``body`` only if rejected.

    There is no fallback to older fetches. Usable bodies are never shuffled: if there are too many latest IDs to
    broadcast, every successful fetch is parsed in its input partition and reduced by ``prune`` before the join.
    """
    successful = filter_successful_fetches(fetches)
    latest_ids = materialize(_get_latest_fetch_ids(successful))
    if is_broadcastable(latest_ids):
        return prune(
            drop_usable_bodies(
                parse_documents(
                    successful.join(F.broadcast(latest_ids), "fetch_id", "left_semi")
                )
            )
        )
    # Use an inner join because the optimizer would push a semi-join down below the parsing step.
    return prune(drop_usable_bodies(parse_documents(successful))).join(
        latest_ids, "fetch_id"
    )


def validate_latest_single_pass(
    fetches: DataFrame, prune: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Single-pass variant of :func:`validate_latest_fetches` for files, whose CIK may appear only in the body."""
    validated = materialize(
        prune(drop_usable_bodies(parse_documents(filter_successful_fetches(fetches))))
    )
    return validated.join(
        broadcast_if_small(_get_latest_fetch_ids(validated)), "fetch_id", "left_semi"
    )


def is_usable() -> Column:
    """Check whether a parsed document passed validation."""
    return F.col("verdict") == "ok"


def get_latest_documents(fetches: DataFrame) -> DataFrame:
    """Return ``cik, facts`` for companies whose latest document passed validation."""
    return validate_latest_fetches(fetches).filter(is_usable()).select("cik", "facts")


def validate_documents(fetches: DataFrame) -> DataFrame:
    """Validate all successful fetches, adding ``verdict``, ``record_count`` (if usable) and an ``is_newest`` flag."""
    successful = filter_successful_fetches(fetches)
    latest_ids = broadcast_if_small(
        _get_latest_fetch_ids(successful).withColumn("is_newest", F.lit(True))
    )
    parsed = parse_documents(successful)
    validated = parsed.withColumn(
        "record_count", F.when(is_usable(), record_count("facts"))
    ).drop("facts")
    return (
        drop_usable_bodies(validated)
        .join(latest_ids, "fetch_id", "left")
        .fillna(False, "is_newest")
    )


def drop_usable_bodies(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null for usable documents. Rejected documents keep it for the quarantine table."""
    return parsed.withColumn("body", F.when(~is_usable(), F.col("body")))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return rejected documents and their rejection reasons for the quarantine table."""
    return parsed.filter(~is_usable()).select(
        "fetch_id", "cik", "fetched_at", "verdict", "body"
    )


def fetch_outcomes(
    companies: DataFrame, fetches: DataFrame, saved: DataFrame
) -> DataFrame:
    """Summarize each company's fetch outcome, with the size and checksum of its ``saved`` document."""
    attempts = fetches.groupBy(normalize_cik("cik").alias("cik")).agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("http_status") == HTTP_NOT_FOUND).alias("not_found"),
    )
    body = F.coalesce("body", F.lit(""))
    documents = saved.select(
        "cik",
        "fetch_id",
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        F.md5(body).alias("body_md5"),
    )
    outcome = (
        F.when(F.isnotnull("fetch_id"), "saved")
        .when(F.col("not_found"), "not_found")
        .when(F.isnotnull("attempts"), "failed")
        .otherwise("not_fetched")
    )
    return (
        companies.join(attempts, "cik", "left")
        .join(documents, "cik", "left")
        .select(
            "cik",
            outcome.alias("outcome"),
            "attempts",
            "fetch_id",
            "body_bytes",
            "body_md5",
        )
        .fillna(0, "attempts")
    )
