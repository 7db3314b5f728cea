"""Normalization and comparison of names and other user-entered text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    lower,
    rtrim,
    translate,
    trim,
    try_element_at,
)

# Line feed, carriage return, tab and no-break space, which appear in names pasted from spreadsheets.
NONSTANDARD_WHITESPACE = "\n\r\t\N{NO-BREAK SPACE}"


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def fold_value(text: str) -> str:
    """Apply the same normalization as `fold` to a Python string."""
    return text.rstrip(" ").lower()


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text is in `values`, ignoring case and trailing spaces."""
    return fold(text).isin(sorted({fold_value(value) for value in values}))


def to_canonical_spelling(text: Column | str, choices: Iterable[str]) -> Column:
    """Map the text to its canonical spelling in `choices`, or null if there is no match."""
    canonical_choices = create_map(
        *(lit(item) for choice in choices for item in (fold_value(choice), choice))
    )
    return try_element_at(canonical_choices, fold(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace nonstandard whitespace with spaces and trim both ends."""
    return trim(
        translate(text, NONSTANDARD_WHITESPACE, " " * len(NONSTANDARD_WHITESPACE))
    )
