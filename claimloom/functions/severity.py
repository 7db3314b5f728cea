"""Severity levels for data integrity check results."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Levels are ordered, so the maximum is the most severe. Unchecked rows have a null level.
CLEAN, NON_CRITICAL, CRITICAL = 0, 1, 2
LEVEL_NAMES = {
    None: "unchecked",
    CLEAN: "clean",
    NON_CRITICAL: "non_critical",
    CRITICAL: "critical",
}
SEVERITY_LABELS = {
    CLEAN: "No Flag",
    NON_CRITICAL: "Non_Critical_Flag",
    CRITICAL: "Critical_Error_Flag",
}

# Levels included in an export for each (critical, non-critical) combination; None means the flag is unset.
# Setting both flags to 1 selects errors only, so CLEAN is excluded.
INCLUDED_LEVELS_BY_FLAGS = {
    (0, 0): (CLEAN,),
    (0, 1): (CLEAN, NON_CRITICAL),
    (1, 0): (CLEAN, CRITICAL),
    (1, 1): (NON_CRITICAL, CRITICAL),
    (1, None): (CRITICAL,),
    (None, 1): (NON_CRITICAL,),
    (0, None): (),
    (None, 0): (),
}


def severity_level() -> Column:
    """Return a check result's severity level. NON_CRITICAL requires the critical flag to be false, not null."""
    critical = col("critical_error_flag")
    non_critical = col("non_critical_flag")
    return (
        when(critical, CRITICAL)
        .when(~critical & non_critical, NON_CRITICAL)
        .otherwise(CLEAN)
    )


def severity_label(level: Column) -> Column:
    """Map a severity level to its display label in reports."""
    return lit(list(SEVERITY_LABELS.values()))[level]
