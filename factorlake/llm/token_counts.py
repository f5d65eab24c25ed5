"""Compute exact token budgets from a histogram of encoded lengths.

The corpus is encoded once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths. Totals, quantiles
and truncation statistics for any context limit are all derived from suffix sums over those lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.bpe import Tokenizer, encoded_length
from factorlake.workspace import Workspace

# A text is under 2^31 bytes, so there are at most 2^19 length buckets of this size.
_LENGTH_BUCKET_SIZE = 1 << 12


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length, in no particular order.

    * ``n_tokens``, ``n_docs``: the length and the number of documents with that length.
    * ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least that length.
    * ``truncated_tokens``: the corpus token count after truncating every document to that length.
    * ``share_at_most``: the fraction of documents of at most that length.
    * ``total_docs``, ``total_tokens``: corpus totals, repeated on every row.

    Null and empty texts have length 0, and rows are not deduplicated. Only ``text_col`` is read. Empty input
    returns no rows.
    """
    lengths = docs.select(encoded_length(F.col(text_col), tokenizer).alias("n_tokens"))
    counts = Workspace(docs.sparkSession).result(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    counts = counts.withColumns(
        {
            "band": F.floor(F.col("n_tokens") / _LENGTH_BUCKET_SIZE),
            "tokens": F.expr("n_tokens * n_docs"),
        }
    )

    longer_buckets_window = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = longer_buckets_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = counts.groupBy("band").agg(
        F.coalesce(F.sum(F.sum("n_docs")).over(longer_buckets_window), F.lit(0)).alias(
            "docs_beyond"
        ),
        F.coalesce(F.sum(F.sum("tokens")).over(longer_buckets_window), F.lit(0)).alias(
            "tokens_beyond"
        ),
        F.sum(F.sum("n_docs")).over(global_window).alias("total_docs"),
        F.sum(F.sum("tokens")).over(global_window).alias("total_tokens"),
    )
    bucket_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    cumulative_counts = counts.join(F.broadcast(bucket_totals), "band").withColumns(
        {
            "docs_at_least": F.col("docs_beyond") + F.sum("n_docs").over(bucket_window),
            "tokens_at_least": F.col("tokens_beyond")
            + F.sum("tokens").over(bucket_window),
        }
    )
    return cumulative_counts.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        F.expr("total_tokens - tokens_at_least + n_tokens * docs_at_least").alias(
            "truncated_tokens"
        ),
        F.expr("(total_docs - docs_at_least + n_docs) / total_docs").alias(
            "share_at_most"
        ),
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each ``share``, the smallest length ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share",
        F.explode(F.lit([float(p) for p in probabilities]).cast("array<double>")),
    )
    return (
        exploded.filter("share_at_most >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents and kept and lost tokens per ``context_limit``, which need not be in the histogram."""

    def total_above_limit(col_name: str) -> Column:
        return F.max(
            F.when(
                F.col("n_tokens") > F.col("context_limit"), F.col(col_name)
            ).otherwise(0)
        )

    tokens_lost = total_above_limit("tokens_at_least") - F.col(
        "context_limit"
    ) * total_above_limit("docs_at_least")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    return exploded.groupBy("context_limit").agg(
        total_above_limit("docs_at_least").alias("docs_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
