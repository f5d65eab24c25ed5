"""Queries that run each operator with production settings on a full table from a corpus directory.

For operators with large outputs, the query returns the size and a digest so that runs can be compared.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import (
    bpe,
    chat,
    class_model,
    decontamination,
    html_extraction,
    pii,
    quality,
)
from factorlake.llm.byte_tokenizers import ByteLevelTokenizer, PieceTokenizer
from factorlake.llm.kernels import Columns, map_column, use_small_batches
from factorlake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from factorlake.llm.nearest_neighbours import nearest_neighbours
from factorlake.llm.pii_patterns import PATTERN_KINDS
from factorlake.llm.repeated_passages import remove_repeated_passages
from factorlake.llm.texts import Texts
from factorlake.llm.token_alignment import TokenizerPair, align_corpus, unpack_tokens
from factorlake.llm.token_counts import length_histogram
from factorlake.session import ensure_parallelism
from factorlake.sources.tables import get_input_path, read_table, read_table_or_empty

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long",
    "conversations": "conv_id long, turn long, role string, text string",
    # No fixed schema, since vector components may be float or double.
    "embeddings": None,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` from ``data_dir``. Also applies :func:`use_small_batches` to the session."""
    use_small_batches(spark)
    return read_table(spark, get_input_path(data_dir, name), CORPUS_TABLES[name])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _digest_ids(rows: pa.Array) -> Columns:
    return {
        "hex": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in rows
        ]
    }


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = bpe.load_tokenizer()
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        map_column(_digest_ids, "hex string", F.col("token_ids"))["hex"].alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a word-bigram similarity of at least 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on synthetic layouts and pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        ensure_parallelism(pages, "page_id"), html_extraction.fit_extractor(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on six sevenths of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    corpus = class_model.tokenize_corpus(_read_documents(spark, data_dir), is_held_out)
    return class_model.score_corpus(corpus, class_model.fit_class_model(corpus))


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.LineModel:
    """Fit the line model on ``docs``, using the ``labels`` and optional ``pages`` tables in ``data_dir``."""
    pages = read_table_or_empty(
        spark, get_input_path(data_dir, "pages"), CORPUS_TABLES["pages"]
    )
    return quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels"), pages
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and pass/fail flags from a model fitted on labelled documents and pages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_model(spark, docs, data_dir)
    evaluated = quality.evaluate_quality(
        ensure_parallelism(docs.select("doc_id", "text"), "doc_id"), model
    )
    return evaluated.drop("text", "line_is_content")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, plus counts and a digest of the pattern-matched spans only."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the tokens retained under each context limit."""
    return length_histogram(_read_documents(spark, data_dir), bpe.load_tokenizer())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping any that are a prefix of another conversation."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes, returning per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five cosine nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def _digest_groups(packed: pa.Array, written: pa.Array) -> Columns:
    """Hash each document's groups, serialized as ``a1,a2|b1;a3|b2,b3``. ``written`` maps packed tokens to strings."""
    tokens = unpack_tokens(packed)
    data, offsets = Texts.of(written.take(tokens.ids))
    bounds = pairwise(offsets[tokens.offsets].tolist())
    return {
        "hex": [
            hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
            for start, end in bounds
        ]
    }


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and SentencePiece tokens of each document, and report link frequency statistics."""
    docs = ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )
    tokenizers = TokenizerPair(ByteLevelTokenizer(), PieceTokenizer())
    token_strings = pa.array(
        [
            f"{n}{sep}"
            for n in range(max(len(tokenizer.sizes) for tokenizer in tokenizers))
            for sep in ",|,;"
        ]
    )
    digest = map_column(
        partial(_digest_groups, written=token_strings), "hex string", F.col("packed")
    )["hex"]
    base_columns = ("doc_id", "n_a", "n_b", "n_groups")
    alignments = align_corpus(docs, tokenizers).select(
        *base_columns, digest.alias("groups_sha256")
    )
    return alignments.select(
        *base_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )
