"""Corpus pipeline: quality filtering, near-deduplication, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``: the session, the output of the previous stage, and the directory containing
the ``labels``, ``benchmark`` and, optionally, ``pages`` tables. All stages except the last preserve their input
columns, regardless of name. Every stage processes texts without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import bpe
from factorlake.llm.decontamination import drop_contaminated
from factorlake.llm.kernels import use_small_batches
from factorlake.llm.near_duplicates import drop_near_duplicates
from factorlake.llm.pii import redact_personal_data
from factorlake.llm.quality import drop_low_quality
from factorlake.llm.queries import quality_model, read_corpus_table
from factorlake.session import ensure_parallelism
from factorlake.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate.

    Null and empty texts are dropped. A text that is exactly half content is kept. Duplicate rows are all kept or all
    dropped.
    """
    return drop_low_quality(
        ensure_parallelism(docs, "doc_id"), quality_model(spark, docs, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80 percent five-word shingle overlap).

    Null and empty texts are not clustered and are kept. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even if several items match equally or the id is null.

    Null and empty texts are kept. Rows with the same id are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, duplicate rows are redacted identically, and overlapping matches are merged.
    """
    use_small_batches(spark)
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Only existing columns with these three names are overwritten. Null and empty texts have no ids, and duplicate rows
    are encoded identically. Among pairs of equal rank, the leftmost is merged first.
    """
    use_small_batches(spark)
    result = bpe.encode_and_decode(F.col("text"), bpe.load_tokenizer())
    ids = result["token_ids"]
    round_trips = result["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    encoded = docs.withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "round_trips": round_trips,
        }
    )
    return encoded.drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the Parquet output of the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for index, (_, stage) in enumerate(STAGES):
            write = workspace.result if index == len(STAGES) - 1 else workspace.table
            previous, docs = docs, write(stage(spark, docs, sf_dir))
            if index:
                workspace.release(previous)
    return docs
