"""Calendar month expressions for reporting periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, sequence, trunc, when

from claimloom.vocabulary import PERIOD

# Current month for reports with no periods: a far-future sentinel, so all billing falls in prior months.
DEFAULT_ANCHOR_MONTH = date(2099, 1, 1)

# Partition column for a stored model's claims and billing tables. Holds the month of the reporting period.
MONTH_PARTITION_COLUMN = "period_month"


def month_start(date_col: Column | str = PERIOD) -> Column:
    """Truncate a date (by default, the reporting period) to the first day of its month."""
    return trunc(date_col, "month")


def month_range(start: Column, stop: Column) -> Column:
    """Return an array of months from `start` (inclusive) to `stop` (exclusive), or null if the range is empty."""
    return when(
        start < stop, sequence(start, add_months(stop, -1), expr("INTERVAL 1 MONTH"))
    )
