"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, list(conditions) or [lit(True)])


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))
