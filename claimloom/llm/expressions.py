"""Text and array column expressions that run in near-linear time in the document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates expressions referenced in a lambda for every array element, and may inline even a named column.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative function such as addition.

    The stride doubles at each step. Appending one element at a time would copy the array on every append.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, index: when(
                index >= stride, combine(acc[index - stride], x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort an array of (`start`, `end`) spans and merge those that overlap or are adjacent."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def starts_new_span(index: Column) -> Column:
            return coalesce(
                get(sorted_spans, index)["start"] > get(max_ends, index - 1), lit(True)
            )

        starts = F.filter(
            sorted_spans["start"], lambda _, index: starts_new_span(index)
        )
        ends = F.filter(max_ends, lambda _, index: starts_new_span(index + 1))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def scan_and_merge(sorted_spans: Column) -> Column:
        return bind(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return bind(sort_array(spans), scan_and_merge)


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the n + 1 byte segments before, between and after n merged byte spans."""

    def split(data: Column, spans: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    return bind(
        data,
        lambda bound_data: bind(
            spans, lambda bound_spans: split(bound_data, bound_spans)
        ),
    )
