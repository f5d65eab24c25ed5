"""Streaming upserts of facts documents into the bronze store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorlake.operators import facts, fetches
from factorlake.operators.fetches import FETCH_ORDER
from factorlake.operators.latest import dedupe_latest, filter_latest_version
from factorlake.plans.lake import Lake
from factorlake.session import ensure_parallelism
from factorlake.sources.documents import parse_documents
from factorlake.streaming.runner import cached, start


def _get_latest_document_rows(rows: DataFrame) -> DataFrame:
    latest_per_period = dedupe_latest(
        rows, ["cik", "period_end", "fy", "fp"], FETCH_ORDER
    )
    return filter_latest_version(latest_per_period, "cik", "period_end", FETCH_ORDER)


def refresh_bronze(
    lake: Lake, fetch_stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep each company's bronze rows in sync with its latest document that yields any rows.

    Unusable documents are quarantined and leave the company's existing rows unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(
            fetches.filter_successful_fetches(ensure_parallelism(batch_df, "fetch_id"))
        )
        with cached(
            facts.keep_mapped_tags(fetches.drop_usable_bodies(parsed))
        ) as pruned:
            lake.quarantine(
                f"arriving_documents/batch={batch_id}",
                fetches.rejected_documents(pruned),
            )
            usable_documents = pruned.filter(fetches.is_usable()).select(
                "cik", *FETCH_ORDER, "facts"
            )
            with cached(facts.build_bronze_rows(usable_documents)) as bronze_rows:
                lake.bronze.merge(bronze_rows, _get_latest_document_rows)

    return start(
        fetch_stream.writeStream.foreachBatch(process_batch), lake, "bronze", interval
    )
