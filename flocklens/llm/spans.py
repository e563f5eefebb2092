"""Column expressions over arrays of spans, which have a ``start`` and an exclusive ``end``."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F

from flocklens.functions.columns import once

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_next(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        end = F.greatest(last["end"], span["end"])
        extended = F.struct(last["start"].alias("start"), end.alias("end"))
        preceding = F.slice(merged, 1, F.size(merged) - 1)
        on_overlap = F.when(
            span["start"] <= last["end"], F.array_append(preceding, extended)
        )
        return on_overlap.otherwise(F.array_append(merged, span))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS_TYPE), merge_next)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint code point spans from ``text``. With no spans it is unchanged."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))

    def join_remaining(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    # UTF-32 is fixed-width, so segments can be sliced without scanning from the start of the text.
    remaining_text = once(F.encode(F.make_valid_utf8(text), "UTF-32"), join_remaining)
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)
