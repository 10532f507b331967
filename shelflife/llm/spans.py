"""Find, sort and redact text spans stored in array columns, using built-in Spark functions.

A span has a `start` and an exclusive `end`, measured in code points. All operations are row-wise and run in
near-linear time in the text length and the number of spans.
"""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    nvl,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARACTERS = 40

_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sums, or maxima, of an array of non-negative integers in O(log n) passes."""
    strides = transform(
        sequence(lit(0), log2(size(values) + 1).cast("int")),
        lambda n: (2**n).cast("int"),
    )
    return aggregate(
        strides,
        values,
        lambda acc, stride: transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        ),
    )


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, or null if there are none.

    Each span includes its `kind`, its `value`, and limited context `before` and `after` it, stopping at adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        return transform(
            prefix_scan(
                transform(values, lambda value, i: length(gaps[i]) + length(value))
            ),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            bind(split(text, pattern), lambda gaps: build_spans(values, gaps)),
        ),
    )


def concat_arrays(arrays: Iterable[Column]) -> Column:
    """Concatenate arrays, skipping any that are null."""
    return flatten(array_compact(array(*arrays)))


def make_finding(span: Column, is_base: Column, score: Column) -> Column:
    """Build a finding from a span. The text is omitted so that a findings table cannot leak sensitive data."""
    span_fields = (span[name].alias(name) for name in ("start", "end", "kind"))
    return struct(*span_fields, is_base.alias("base"), score.alias("score"))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the preceding spans for each sorted span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def sort_and_prune_findings(findings: Column, kinds: Sequence[str]) -> Column:
    """Sort findings by start, then by order in `kinds`, and drop non-base findings contained in an earlier one."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span.start, array_position(lit(kinds), span.kind), span.alias("span")
        )

    def drop_contained(spans: Column) -> Column:
        return bind(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.base | (span.end > max_ends[i])
            ),
        )

    return bind(sort_array(transform(findings, add_sort_key))["span"], drop_contained)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans in the text with `<KIND>`. Overlapping spans share the first one's placeholder."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    # Use fixed-width UTF-32: each UTF-8 substring scans from the start, which takes quadratic time with many spans.
    utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
    redacted = bind(
        utf32_bytes,
        lambda encoded: bind(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(encoded, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
