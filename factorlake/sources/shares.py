"""Read and write the shares outstanding CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.schemas import SHARES

NULL_MARKER = "NA"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": NULL_MARKER,
}


def write_shares(shares: DataFrame, path: str) -> None:
    """Overwrite the CSV at ``path`` with ``ticker,shares_outstanding`` rows, writing null counts as ``NA``."""
    shares.select("ticker", "shares_outstanding").write.csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )


def read_shares(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV written by :func:`write_shares`. ``NA`` means null for a share count but is a valid ticker.

    Rows are deduplicated by ticker to prevent join fan-out. Conflicting counts for a ticker raise an error.
    """
    raw_df = spark.read.csv(path, schema=SHARES, multiLine=True, **_CSV_OPTIONS).fillna(
        NULL_MARKER, "ticker"
    )
    min_shares = F.min("shares_outstanding")
    max_shares = F.max("shares_outstanding")
    conflict_error = F.raise_error(
        F.format_string("The shares file has differing counts for %s.", "ticker")
    )
    share_count = F.when(min_shares < max_shares, conflict_error).otherwise(max_shares)
    return raw_df.groupBy("ticker").agg(share_count.alias("shares_outstanding"))
