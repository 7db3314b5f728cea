"""Status predicates for open or reserved claims and active contracts."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from claimloom.functions.logic import all_of, is_true
from claimloom.functions.text import is_one_of

# All status values that mark a claim as closed.
CLOSED_STATUSES = ("c", "cl", "clre", "closed", "re-closed", "withdrawn", "denied")

# Columns that determine a contract's reserve status. Defence fees are excluded.
RESERVE_COLUMNS = (
    "reserve_indemnity",
    "reserve_fees",
    "reserve_expenses",
    "reserve_attorney_coverage_fees",
    "reserve_adjusters_fees",
    "reserve_tpa_fees",
)

# Maps each filter option to the required flag value; None matches both true and false.
STATUS_OPTIONS = {"Active": True, "Inactive": False, "All": None}
ROLLUP_OPTIONS = {"True": True, "False": False, "All": None}


def is_open() -> Column:
    """Check whether a claims row is open. A null or unknown status counts as open."""
    return ~is_true(is_one_of("claim_status", CLOSED_STATUSES))


def is_reserved() -> Column:
    """Check whether a claims row has a reserve. Null and negative amounts count, as they aren't known to be settled."""
    return ~is_true(all_of(col(reserve) == 0 for reserve in RESERVE_COLUMNS))


def matches_option(flag: str, option: str) -> Column:
    """Check whether a boolean column matches a status or rollup option. Null never matches, even for 'All'."""
    expected = (STATUS_OPTIONS | ROLLUP_OPTIONS)[option]
    return col(flag).isNotNull() if expected is None else col(flag) == expected


def flag_to_digit(flag: Column) -> Column:
    """Format a boolean flag as '1' or '0' for reports."""
    return flag.cast("int").cast("string")
