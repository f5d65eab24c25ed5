"""Format chat logs as training text, dropping snapshots that are a prefix of a longer conversation.

Chat services often log the whole conversation again after every turn. Each turn gets a rolling hash of the
conversation so far, and an anti-join drops every conversation whose final hash matches a proper prefix of another.

Conversations are processed in segments, so long ones and ones with many tied turn numbers are spread across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorlake.session import hint_broadcast_if_small
from factorlake.workspace import Workspace

_TURN_RANGE_KEYS = ["conv_id", "stretch"]
_SEGMENT_KEYS = ["conv_id", "segment"]
# The rolling hash consists of two independent 64-bit halves.
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def _normalize_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_segment: int
) -> DataFrame:
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        turn_number.alias("turn"),
        F.floor(turn_number / turns_per_segment).alias("stretch"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    )


def _assign_segments(
    turns: DataFrame, turns_per_segment: int, workspace: Workspace
) -> DataFrame:
    """Add a ``segment`` column that sorts in turn order.

    A segment is normally a range of turn numbers. If ties skew a range to over twice ``turns_per_segment`` distinct
    turns, each (turn, role) group in it is split into digest ranges of about ``turns_per_segment`` turns each.
    """
    tie_keys = [*_TURN_RANGE_KEYS, "turn", "role"]
    skew_threshold = 2 * turns_per_segment
    oversized = workspace.table(
        turns.groupBy(*_TURN_RANGE_KEYS).count().filter(F.col("count") > skew_threshold)
    )
    ties = turns.join(
        hint_broadcast_if_small(oversized), _TURN_RANGE_KEYS, "left_semi"
    ).groupBy(*tie_keys)
    ties = ties.agg(F.count_distinct("digest").alias("n_tied"))
    skewed = ties.withColumn(
        "n", F.sum("n_tied").over(Window.partitionBy(*_TURN_RANGE_KEYS))
    ).filter(F.col("n") > skew_threshold)
    range_counts = workspace.result(
        skewed.select(
            *tie_keys, F.ceil(F.col("n_tied") / turns_per_segment).alias("n_ranges")
        )
    )

    digest_range = F.shiftright(
        F.conv(F.substring("digest", 1, 8), 16, 10).cast("long") * F.col("n_ranges"), 32
    )
    subrange = F.when(
        F.isnotnull("n_ranges"), F.struct("turn", "role", digest_range.alias("range"))
    ).alias("within")
    return turns.join(
        hint_broadcast_if_small(range_counts), tie_keys, "left"
    ).withColumn("segment", F.struct("stretch", subrange))


def _prefix_hashes(turns: Column, offset: Column, initial_hash: Column) -> Column:
    """Return the rolling hash at each turn of a segment: the cumulative XOR of the (position, role, digest) hashes."""

    def append_hash(hashes: Column, turn: Column) -> Column:
        previous = F.element_at(hashes, -1)
        position = offset + F.size(hashes)
        turn_hash = {
            half: F.xxhash64(F.lit(half), position, turn["role"], turn["digest"])
            for half in _HASH_COLUMNS
        }
        return F.array_append(
            hashes,
            F.struct(
                *(
                    previous[half].bitwiseXOR(turn_hash[half]).alias(half)
                    for half in _HASH_COLUMNS
                )
            ),
        )

    initial = F.array(initial_hash).cast("array<struct<high: long, low: long>>")
    return F.slice(F.aggregate(turns, initial, append_hash), 2, F.size(turns))


def _link_segments(segments: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each segment's turn ``offset``, the hash ``before`` it and, for the last segment, the ``final`` hash."""
    window = Window.partitionBy("conv_id").orderBy("segment")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)

    def cumulative_hash(frame: WindowSpec) -> Column:
        return F.struct(
            *(
                F.zeroifnull(F.bit_xor(f"own.{half}").over(frame)).alias(half)
                for half in _HASH_COLUMNS
            )
        )

    offsets = workspace.table(
        segments.select(
            *_SEGMENT_KEYS,
            F.zeroifnull(F.sum(F.size("turns")).over(preceding)).alias("offset"),
        )
    )
    segment_hash = F.element_at(
        _prefix_hashes(F.col("turns"), F.col("offset"), F.struct(F.lit(0), F.lit(0))),
        -1,
    )
    hashed = segments.join(hint_broadcast_if_small(offsets), _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, "offset", segment_hash.alias("own")
    )
    final_hash = F.when(
        F.lead("segment").over(window).isNull(), cumulative_hash(window)
    )
    return workspace.table(
        hashed.select(
            *_SEGMENT_KEYS,
            "offset",
            cumulative_hash(preceding).alias("before"),
            final_hash.alias("final"),
        )
    )


def _find_maximal_conversations(segments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` and copy count of each distinct conversation that is not a prefix of a longer one."""
    by_final_hash = links.filter("final IS NOT NULL").groupBy("final.high", "final.low")
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    hashes = _prefix_hashes(F.col("turns"), F.col("offset"), F.col("before"))
    non_final_hashes = F.slice(
        hashes, 1, F.size("turns") - F.isnotnull("final").cast("int")
    )
    proper_prefixes = (
        segments.join(hint_broadcast_if_small(links), _SEGMENT_KEYS)
        .select(F.inline(non_final_hashes))
        .distinct()
    )
    return deduplicated.join(proper_prefixes, _HASH_COLUMNS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return [
        F.array_join(
            F.transform(
                turns, lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate(turns, initial, accumulate_spans)["spans"].alias("trained_spans"),
    ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate conversations and render them as ``(conv_id, part, n_turns, n_copies, text, trained_spans)``.

    ``turns`` has columns ``(conv_id, turn, role, text)``. A conversation is dropped if its roles and texts are a prefix
    of a longer one. Among ``n_copies`` identical conversations, the smallest id is kept. ``trained_spans`` holds the
    end-exclusive code point ranges of the trained role's texts and closing markers. A conversation of up to
    ``part_turns`` turns produces one row, part 0. Longer ones may be split into parts to be concatenated in order.

    Rows with a null ``conv_id`` are skipped, and duplicate rows count once. A null text is treated as empty, and a null
    role as the unknown role. Null turn numbers sort last, and ties are broken by role and then by text digest. Other
    columns are ignored, and empty input produces no rows.
    """
    with Workspace(turns.sparkSession) as workspace:
        turns = _assign_segments(
            _normalize_turns(turns, template, part_turns), part_turns, workspace
        )
        digests = F.sort_array(F.collect_set(F.struct("turn", "role", "digest"))).alias(
            "turns"
        )
        segments = workspace.table(turns.groupBy(*_SEGMENT_KEYS).agg(digests))
        links = _link_segments(segments, workspace)
        parts = links.select(
            *_SEGMENT_KEYS, F.floor(F.col("offset") / part_turns).alias("part")
        )
        retained_segments = workspace.result(
            _find_maximal_conversations(segments, links).join(
                hint_broadcast_if_small(parts), "conv_id"
            )
        )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", "digest", "text"))
    ).alias("turns")
    grouped = (
        turns.join(hint_broadcast_if_small(retained_segments), _SEGMENT_KEYS)
        .groupBy("conv_id", "part", "n_copies")
        .agg(sorted_turns)
    )
    rendered = _render_turns(F.col("turns"), template)
    return grouped.select(
        "conv_id", "part", F.size("turns").alias("n_turns"), "n_copies", *rendered
    )
