"""Detect and redact PII. Rows are processed independently with built-in expressions, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import let, running_maxima
from starloom.llm.pii.candidates import (
    KINDS,
    LOOSE_GENERATORS,
    VALIDATED_GENERATORS,
    features,
    find_candidate_spans,
)
from starloom.llm.pii.model import SpanModel
from starloom.llm.tables import columns_except, quoted

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Add `pii_spans`: the email addresses, IP addresses, card numbers and phone numbers in each full `text`.

    Each span has `kind`, `start` and exclusive `end` in code points, `validated` and `probability`. Spans that match a
    strict format and pass its check are validated and always included. Loose candidates are included if they meet the
    model's threshold for their kind and no other span contains them. Spans may overlap and are sorted by start and kind.

    A null or empty text has no spans. Every row is kept, including duplicates. The new column overwrites any with the
    same name, other columns pass through, and empty input yields empty output.
    """
    model = model or SpanModel.load()
    row = F.struct(*map(quoted, columns_except(documents, ["pii_spans"]))).alias("row")
    text = F.make_valid_utf8("text")
    candidates_df = documents.select(
        row,
        find_candidate_spans(text, VALIDATED_GENERATORS).alias("validated"),
        find_candidate_spans(text, LOOSE_GENERATORS).alias("loose"),
    )
    features_df = candidates_df.withColumn("features", F.transform("loose", features))

    thresholds = F.create_map(
        *(F.lit(value) for pair in model.thresholds.items() for value in pair)
    )
    scored = F.zip_with(
        "loose",
        model.probabilities("features"),
        lambda span, probability: _to_sortable_span(span, True, probability),
    )
    accepted = F.filter(scored, lambda span: span.probability >= thresholds[span.kind])
    validated = F.transform(
        "validated", lambda span: _to_sortable_span(span, False, F.lit(1.0))
    )
    spans = let(F.sort_array(F.concat(validated, accepted)), _drop_covered_spans)
    return features_df.select(
        "row.*", _sort_by_start_and_kind(spans).alias("pii_spans")
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's kind. Offsets in `pii_spans` refer to the
    original text. Texts without spans, including nulls, are unchanged.
    """
    spans = F.col("pii_spans")

    def redact(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so a slice costs only its own length; UTF-8 would require a scan from the start.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    encoded = F.encode(F.make_valid_utf8("text"), "UTF-32")
    redacted = let(
        encoded,
        lambda utf32: let(
            running_maxima(spans.end), lambda max_ends: redact(utf32, max_ends)
        ),
    )
    detected_df = find_personal_data(documents, model)
    return detected_df.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    )


def _to_sortable_span(span: Column, is_loose: bool, probability: Column) -> Column:
    """Convert a span to a struct that sorts after every span that covers it."""
    sort_keys = (
        span.start.alias("start"),
        (-span.end).alias("minus_end"),
        F.lit(is_loose).alias("is_loose"),
    )
    return F.struct(
        *sort_keys,
        span.kind.alias("kind"),
        span.end.alias("end"),
        probability.alias("probability"),
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span.is_loose
            | (span.end > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
        )

    return let(running_maxima(spans.end), filter_spans)


def _sort_by_start_and_kind(spans: Column) -> Column:
    def add_sort_keys(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        output_span = F.struct(
            *fields,
            (~span.is_loose).alias("validated"),
            span.probability.alias("probability"),
        )
        kind_order = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(
            span.start.alias("start"),
            kind_order.alias("kind_order"),
            output_span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_keys))["span"]
