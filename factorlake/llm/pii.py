"""PII detection and redaction, using patterns for standard formats and a span model for the rest."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.kernels import Columns, map_column
from factorlake.llm.pii_examples import generate_synthetic_examples
from factorlake.llm.pii_model import SpanModel, fit_span_model
from factorlake.llm.pii_patterns import Span, find_pattern_spans
from factorlake.llm.texts import to_strings

Finding = tuple[str, int, int, bool]


@cache
def default_model() -> SpanModel:
    """Return the default span model, trained on synthetic examples.

    It detects names, birth dates, street and network addresses, emails, phones, cards, accounts, ids and secrets.
    """
    return fit_span_model(generate_synthetic_examples())


def _merge_findings(
    pattern_spans: Sequence[Span], model_spans: Sequence[Span]
) -> list[Finding]:
    """Return all pattern spans plus the model spans not contained in one, stably sorted by start offset."""
    pattern_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    uncovered = [
        span
        for span in model_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(
        [(*span, True) for span in pattern_spans]
        + [(*span, False) for span in uncovered],
        key=lambda span: span[1],
    )


def _detect_pii(texts: Sequence[str], model: SpanModel) -> list[list[Finding]]:
    return [
        _merge_findings(find_pattern_spans(text), spans)
        for text, spans in zip(texts, model.find(texts))
    ]


def _detect_batch(column: pa.Array, model: SpanModel) -> Columns:
    return {"spans": _detect_pii(to_strings(column), model)}


def _mask_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _redact_batch(column: pa.Array, model: SpanModel) -> Columns:
    texts = to_strings(column)
    return {
        "text": [
            _mask_text(text, findings) if findings else None
            for text, findings in zip(texts, _detect_pii(texts, model))
        ]
    }


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end, by_pattern)`` of each PII span in the full ``text``.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, then in ``PATTERN_KINDS`` order, with
    model spans last; spans of different kinds may overlap. Null or empty text has no spans. Rows are processed
    independently without a shuffle, so duplicate rows get the same spans. An existing ``spans`` column is overwritten,
    other columns pass through, and empty input returns no rows.
    """
    schema = (
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    findings = map_column(
        partial(_detect_batch, model=model or default_model()), schema, F.col("text")
    )
    return docs.withColumn("spans", findings["spans"])


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text and text without PII are left unchanged.
    """
    redacted = map_column(
        partial(_redact_batch, model=model or default_model()),
        "text string",
        F.col("text"),
    )
    return docs.withColumn("text", F.coalesce(redacted["text"], "text"))
