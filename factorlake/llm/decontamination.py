"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Items and documents are converted to templates, and their token windows are joined on a hash key. Matches with the same
relative offset form an alignment. An alignment counts only if its slots are consistent: repeated occurrences of a value
in the item must map to a single value in the document.

A common phrase can occur in many items and many documents. To limit join fan-out, documents with identical window hits
are aligned once, through a representative document (``leader``). Candidate pairs are generated only from each item's
rarer windows, so a common phrase that is too short for a match produces no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.arrays import sizes_to_offsets, concat_ranges, sums
from factorlake.llm.kernels import (
    Columns,
    lists,
    numbers,
    map_slices,
    unique_column_name,
)
from factorlake.llm.templates import (
    LITERAL,
    NAME,
    NUMBER,
    READINGS,
    UNIT,
    UNIT_MASK,
    WORD,
    Templates,
)
from factorlake.session import repartition_for_skewed_join, hint_broadcast_if_small
from factorlake.workspace import Workspace

_WINDOW_SCHEMA = (
    "id long, n_tokens int, place int, key long, values array<long>, types array<byte>"
)
# The prefilter has between 2^16 and 2^28 bits, so at most 32 MiB is sent to each executor.
_PREFILTER_BITS_RANGE = (16, 28)
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: consistent windows must cover ``min_tokens`` or ``min_share`` of an item's tokens.

    There is no minimum item length. Items shorter than a window must match in full. Items with fewer than
    ``template_words`` non-slot words must match literally, since changing a slot such as a country changes the question.
    Items under ``phrase_tokens`` tokens must match the entire document. Matches under ``strong_tokens`` are ``weak``.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    template_words: int = 7
    phrase_tokens: int = 3
    strong_tokens: int = 5
    min_consistency: float = 0.75


@dataclass(frozen=True)
class _BitmapPrefilter:
    """Bitmap of item key prefixes that drops most non-matching keys before the join, with no false negatives."""

    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, windows: DataFrame) -> _BitmapPrefilter:
        prefix_bits = int(
            np.clip((1024 * windows.count()).bit_length(), *_PREFILTER_BITS_RANGE)
        )
        bit_index = f"shiftrightunsigned(key, {64 - prefix_bits})"
        by_word = windows.groupBy(F.expr(f"{bit_index} DIV 64").alias("word"))
        word_masks = by_word.agg(
            F.expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("bits")
        ).toArrow()
        words = np.zeros(1 << prefix_bits - 6, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words, 64 - prefix_bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bit_index = (keys >> self.shift).view(np.int64)
        return np.flatnonzero(self.words[bit_index >> 6] >> (bit_index & 63) & 1)


def _extract_windows(
    rows: pa.RecordBatch,
    overlap: OverlapConfig,
    widths: Sequence[int],
    sieve: _BitmapPrefilter | None,
) -> Columns:
    """Extract the document windows that pass the prefilter, or each item's widest windows if ``sieve`` is ``None``."""
    templates = Templates.of(rows["text"])
    sizes, chunks = np.diff(templates.offsets), []
    is_template = (
        sums(templates.types == WORD, templates.offsets) >= overlap.template_words
    )
    for width, reading in product(widths, (*READINGS, LITERAL)):
        keys = templates.window_keys(width, reading)
        starts = sieve.passes(keys) if sieve else np.arange(len(keys))
        row_idx = np.searchsorted(templates.offsets, starts, "right") - 1
        valid = starts + width <= templates.offsets[row_idx + 1]
        if width < overlap.phrase_tokens:
            valid &= sizes[row_idx] == width
        if not sieve:
            valid &= (np.minimum(sizes[row_idx], overlap.window) == width) & (
                is_template[row_idx] == (reading != LITERAL)
            )
        chunks.append(
            np.column_stack(
                (
                    row_idx,
                    starts,
                    np.full(len(row_idx), width),
                    keys[starts].view(np.int64),
                )
            )[valid]
        )
    row_idx, starts, width, keys = np.unique(np.concatenate(chunks), axis=0).T
    token_idx = concat_ranges(starts, width)
    offsets = sizes_to_offsets(width)
    return {
        "id": numbers(rows, "id")[0][row_idx],
        "n_tokens": sizes[row_idx],
        "place": starts - templates.offsets[row_idx],
        "key": keys,
        "values": lists(templates.values[token_idx].view(np.int64), offsets),
        "types": lists(templates.types[token_idx], offsets),
    }


def _id_or_digest(id_column: str) -> Column:
    """Return the row's id, falling back to a hash of its text if the id is null."""
    return F.coalesce(F.col(id_column).cast("long"), F.xxhash64("text"))


def _build_windows_df(
    table: DataFrame,
    id_column: str,
    overlap: OverlapConfig,
    widths: Sequence[int],
    sieve: _BitmapPrefilter | None = None,
) -> DataFrame:
    texts = table.select(_id_or_digest(id_column).alias("id"), "text").dropna()
    return map_slices(
        texts,
        partial(_extract_windows, overlap=overlap, widths=widths, sieve=sieve),
        _WINDOW_SCHEMA,
        "text",
    )


def _slot_pairs() -> Column:
    """Pair each slot's item value (``asked``) and document value (``given``). Quantities split into number and unit."""

    def masked_slot_sql(slot_type: int, mask: int) -> str:
        return f"named_struct('type', {slot_type}Y, 'asked', slot.asked & {mask}, 'given', slot.given & {mask})"

    split_sql = f"if(slot.type = {NUMBER}, array({masked_slot_sql(NUMBER, ~UNIT_MASK)}, {masked_slot_sql(UNIT, UNIT_MASK)}), array(slot))"
    pairs_sql = (
        f"flatten(transform(arrays_zip(type, asked, given), slot -> {split_sql}))"
    )
    return F.expr(
        f"filter({pairs_sql}, slot -> slot.type != {WORD} and slot.asked != 0)"
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """Count excess distinct slot pairs, given that each item value must map to one value and names map one-to-one."""
    name_slots = F.filter(slots, lambda slot: slot["type"] == NAME)
    value_conflicts = F.size(slots) - F.size(F.array_distinct(slots["asked"]))
    return (
        value_conflicts
        + F.size(name_slots)
        - F.size(F.array_distinct(name_slots["given"]))
    )


def _find_window_hits(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig, workspace: Workspace
) -> DataFrame:
    """Return ``(doc_id, at, key, given)`` for windows shared with an item, with ``at`` relative to a document's first hit."""
    widths = [
        width for (width,) in items.select(F.size("values")).distinct().collect()
    ] or [overlap.window]
    prefiltered = _build_windows_df(
        docs, "doc_id", overlap, widths, _BitmapPrefilter.of(items)
    )
    hits = prefiltered.join(
        hint_broadcast_if_small(items.select("key")), "key", "left_semi"
    )
    hits = hits.selectExpr(
        "id AS doc_id", "place AS at", "key", "values AS given"
    ).distinct()
    return workspace.table(
        hits.withColumn(
            "at", F.col("at") - F.min("at").over(Window.partitionBy("doc_id"))
        )
    )


def _find_representative_docs(hits: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(doc_id, leader)``, where ``leader`` is the smallest id with the same 128-bit fingerprint of its hits."""
    hash_cols = [
        F.bit_xor(F.xxhash64(F.lit(name), "at", "key", "given")).alias(name)
        for name in _HASH_COLUMNS
    ]
    fingerprints = workspace.table(hits.groupBy("doc_id").agg(*hash_cols))
    representatives = workspace.table(
        fingerprints.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("leader"))
    )
    return workspace.result(
        fingerprints.join(
            hint_broadcast_if_small(representatives), _HASH_COLUMNS
        ).select("doc_id", "leader")
    )


def _meets_overlap_threshold(tokens: Column, overlap: OverlapConfig) -> Column:
    return (tokens >= overlap.min_tokens) | (
        tokens / F.col("n_tokens") >= overlap.min_share
    )


def _places() -> Column:
    return F.sequence("place", F.col("place") + F.size("values") - 1)


def _candidates(hits: DataFrame, items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Generate candidate ``(leader, id)`` pairs by prefix filtering, with one row per hit on an unpruned window.

    An item's most frequent windows are pruned as long as their combined coverage stays below the match threshold.
    Every match must then include one of the remaining windows, so there are no false negatives.
    """
    key_counts = hits.groupBy("key").agg(F.count("*").alias("holders"))
    by_frequency = Window.partitionBy("id").orderBy(F.desc("holders"), "place", "key")
    ranked = items.join(key_counts, "key").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    # Each additional position covers another token, so windows beyond this rank can never be pruned.
    may_prune = F.col("rank") <= len(READINGS) * overlap.min_tokens
    coverage = F.size(
        F.array_distinct(
            F.flatten(F.collect_list(F.when(may_prune, _places())).over(by_frequency))
        )
    )
    unpruned = ranked.withColumn("covered", coverage).filter(
        ~may_prune | _meets_overlap_threshold(F.col("covered"), overlap)
    )
    return (
        hits.select("leader", "key")
        .join(unpruned.select("id", "key"), "key")
        .drop("key")
    )


def _align_hits(
    hits: DataFrame, items: DataFrame, overlap: OverlapConfig, workspace: Workspace
) -> DataFrame:
    """Find the items that each ``leader`` matches, based on the token coverage of its consistent alignments."""
    candidate_pairs = workspace.table(_candidates(hits, items, overlap).distinct())
    windows = items.withColumn("places", _places()).withColumnsRenamed(
        {"values": "asked", "types": "type"}
    )
    shared_windows = candidate_pairs.join(windows, "id").join(hits, ["leader", "key"])
    alignments = shared_windows.groupBy(
        "leader", "id", "n_tokens", F.col("at") - F.col("place")
    ).agg(
        F.array_distinct(F.flatten(F.collect_list(_slot_pairs()))).alias("slots"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
    )
    consistent = alignments.filter(
        _count_slot_conflicts(F.col("slots"))
        <= (1 - overlap.min_consistency) * F.size("slots")
    )
    has_changed_slot = F.exists("slots", lambda slot: slot["asked"] != slot["given"])
    matches = consistent.groupBy("leader", "id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
            "matched_tokens"
        ),
        F.max("n_tokens").alias("n_tokens"),
        F.bool_or(has_changed_slot).alias("reparameterised"),
    )
    n_matched = F.col("matched_tokens")
    share = (n_matched / F.col("n_tokens")).alias("item_share")
    is_weak = (n_matched < overlap.strong_tokens).alias("weak")
    return matches.filter(_meets_overlap_threshold(n_matched, overlap)).select(
        "leader", "id", n_matched, share, "reparameterised", is_weak
    )


def _find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the representative of each document with a window hit, and the items that each representative matches."""
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.table(
            _build_windows_df(
                benchmark, "item_id", overlap, range(1, overlap.window + 1)
            ).distinct()
        )
        hits = _find_window_hits(docs, items, overlap, workspace)
        representatives = _find_representative_docs(hits, workspace)
        representative_hits = workspace.table(
            hits.join(
                hint_broadcast_if_small(representatives.filter("doc_id = leader")),
                "doc_id",
            )
        )
        item_ids = benchmark.select(
            _id_or_digest("item_id").alias("id"), F.col("item_id").cast("long")
        ).distinct()
        return representatives, workspace.result(
            item_ids.join(
                _align_hits(representative_hits, items, overlap, workspace), "id"
            ).drop("id")
        )


def _resolve_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.select(
        _id_or_digest("doc_id").alias("doc_id"), F.col("doc_id").alias("own_id")
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, matched_tokens, item_share, reparameterised, weak)`` for each document-item match.

    ``docs`` needs ``doc_id`` and ``text``, and ``benchmark`` needs ``item_id`` and ``text``. Case, punctuation and
    whitespace are ignored. Null text never matches. Rows are grouped by id, or by text if the id is null.
    """
    representatives, matches = _find_benchmark_overlaps(docs, benchmark, overlap)
    doc_matches = (
        _resolve_doc_ids(docs)
        .join(representatives, "doc_id")
        .distinct()
        .join(matches, "leader")
    )
    return doc_matches.drop("leader", "doc_id").withColumnRenamed("own_id", "doc_id")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, matched_tokens, reparameterised, weak)`` per row of ``docs``.

    The last four columns describe the item with the most matched tokens, with ties broken by smallest id. Unmatched
    documents, including null or empty ones, get a null ``item_id``, zero counts and false flags. Texts are never
    truncated, and rows with a null id are also searched. Duplicate rows get the same flags, and other columns are
    ignored. An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    best_match = F.min(
        F.struct(
            -F.col("matched_tokens"),
            "item_id",
            "matched_tokens",
            "reparameterised",
            "weak",
        )
    )
    representatives, matches = _find_benchmark_overlaps(docs, benchmark, overlap)
    summaries = matches.groupBy("leader").agg(
        F.count("*").alias("n"), best_match.alias("best")
    )
    doc_summaries = hint_broadcast_if_small(
        Workspace(docs.sparkSession).result(
            representatives.join(repartition_for_skewed_join(summaries), "leader")
        )
    )
    return (
        _resolve_doc_ids(docs)
        .join(doc_summaries, "doc_id", "left")
        .select(
            F.col("own_id").alias("doc_id"),
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.matched_tokens", F.lit(0)).alias("matched_tokens"),
            *(
                F.coalesce(f"best.{name}", F.lit(False)).alias(name)
                for name in ("reparameterised", "weak")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    representatives, matches = _find_benchmark_overlaps(docs, benchmark, overlap)
    join_key = unique_column_name(docs, "leak")
    contaminated_ids = representatives.join(matches, "leader", "left_semi").select(
        F.col("doc_id").alias(join_key)
    )
    contaminated_ids = hint_broadcast_if_small(
        Workspace(docs.sparkSession).result(contaminated_ids)
    )
    return docs.join(
        contaminated_ids, _id_or_digest("doc_id") == F.col(join_key), "left_anti"
    )
