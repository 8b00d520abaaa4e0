"""Regex-based detection and replacement of personal data (PII), running entirely in the JVM.

A span is a struct of ``kind``, ``start``, exclusive ``end`` and ``value``, with offsets in code
points. The patterns are possessive and anchored, so they run in linear time and cannot overflow
the stack on any input.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rollmatch.functions.text import digits
from rollmatch.llm.columns import let, scan

_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


class Detector(NamedTuple):
    """Detects one kind of PII as the leftmost, non-overlapping matches that pass ``is_valid``.

    ``clue`` is a substring of every match, used as a prefilter to skip texts that lack it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    clue: str = ""


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return when(index % 2 == 1, lit(_LUHN_DOUBLED)[number]).otherwise(number)

    terms = transform(split(reverse(digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(length(digits(value)) <= 19, checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(digits(value)).between(9, 15)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = (
    rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)

DETECTORS = (
    Detector("email", _EMAIL_PATTERN, clue="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clue="+"),
)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Return a span for each match of ``pattern``, with offsets from a running sum of lengths."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = F.slice(scan(strides, lambda end, stride: end + stride), 2, size(values))
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                lit(kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    extracted = regexp_extract_all(text, lit(pattern), 0)
    return let(
        extracted,
        lambda values: when(size(values) > 0, to_spans(values)).otherwise(array()),
    )


def detect_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the spans in a non-null text, ordered by detector, then start. Kinds may overlap."""

    def run_detector(detector: Detector) -> Column:
        candidates = matches(text, detector.pattern, detector.kind)
        valid_spans = F.filter(candidates, lambda span: detector.is_valid(span.value))
        return when(text.contains(detector.clue), valid_spans).otherwise(array())

    return concat(*map(run_detector, detectors))


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` extracts that range of the text.

    ``substring`` scans a string from the beginning on every call. UTF-32 is fixed-width and allows
    random access, so a long text with many spans is still scanned only once.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        chunk = substring(encoded, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: body(lambda *bounds: slice_utf32(encoded, *bounds)),
    )


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop those fully covered by earlier spans."""
    keyed_spans = transform(
        spans, lambda span: struct(span.start, -span.end, span.alias("span"))
    )

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            scan(transform(sorted_spans, lambda span: span.end), greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.end > max_ends[i]
            ),
        )

    return let(
        transform(sort_array(keyed_spans), lambda entry: entry.span), drop_covered
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are removed in full."""

    def rebuild_text(
        sorted_spans: Column, slicer: Callable[[Column, Column], Column]
    ) -> Column:
        def previous_end(i: Column) -> Column:
            return coalesce(get(sorted_spans, i - 1).end, lit(0))

        parts = transform(
            sorted_spans,
            lambda span, i: concat(
                slicer(previous_end(i), span.start), replacement(span)
            ),
        )
        return concat(
            array_join(parts, ""),
            slicer(previous_end(size(sorted_spans)), length(text)),
        )

    replaced = let(
        drop_nested_spans(spans),
        lambda outer_spans: with_text_slicer(
            text, lambda slicer: rebuild_text(outer_spans, slicer)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
