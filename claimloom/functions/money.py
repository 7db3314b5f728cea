"""Aggregation helpers for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from claimloom.vocabulary import MONEY_TOTAL


def null_to_zero(amount: Column | str) -> Column:
    """Coalesce a null amount or count to 0."""
    return coalesce(amount, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if the input is empty or all null."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)
