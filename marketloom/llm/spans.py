"""Column expressions for locating, replacing and summarising text spans.

A span has zero-based ``start`` and ``end`` offsets in code points, with the end exclusive. No
expression rescans the text for each span, so texts with many spans remain cheap to process.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.arrays import let, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def locate(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for each match. The pattern must not match an empty string."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(strides, add),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
            ),
        )

    return let(build_spans, find_matches(text, pattern), F.split(text, pattern))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. Overlaps use the first span's replacement."""

    def apply_replacements(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def max_end_before(i: Column) -> Column:
            return F.coalesce(F.get(max_ends, i - 1), F.lit(0))

        segments = F.transform(
            sorted_spans,
            lambda span, i: F.when(
                span["start"] >= max_end_before(i),
                F.concat(
                    slice_text(max_end_before(i), span["start"]), replacement(span)
                ),
            ),
        )
        suffix = slice_text(
            max_end_before(F.size(max_ends)), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(F.array_join(segments, ""), suffix)

    # UTF-32 uses four bytes per character, so slicing does not need to scan the preceding text.
    return let(
        apply_replacements,
        F.encode(text, "UTF-32"),
        spans,
        prefix_scan(spans["end"], F.greatest),
    )


def span_summary_columns(
    spans: Column, pattern_kinds: Sequence[str], extra_kind: str
) -> list[Column]:
    """Return columns that summarise spans without exposing their text.

    ``n_KIND`` counts each kind, and ``spans`` lists all spans as ``kind:start:end``.
    ``base_sha256`` is the digest of that list restricted to the pattern kinds. These depend
    only on the text, so the digest is comparable across runs on different corpora.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(selected: Column) -> Column:
        entries = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return [
        *map(count_spans, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(extra_kind),
    ]
