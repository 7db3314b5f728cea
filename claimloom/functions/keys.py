"""Composite join keys for access control, files and billing."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rtrim, substring, upper, when

from claimloom.vocabulary import REPORTED_NAME_COLUMNS, UMR

MISSING_CODE = "0"
BROKER_LENGTH = 5

# The claims columns that follow the UMR in each key.
KEY_CODES = {
    "bdx_key": (
        "risk_code",
        "lloyds_cat_code",
        "section_no",
        "settlement_currency",
        "year_of_account",
    ),
    "umr_rc_cc_sn": ("risk_code", "lloyds_cat_code", "section_no"),
    "umr_rc_sn": ("risk_code", "section_no"),
    "umr_rc_cc": ("risk_code", "lloyds_cat_code"),
    "umr_cc": ("lloyds_cat_code",),
    "umr_rc": ("risk_code",),
}
CONTRACT_CODES = KEY_CODES["bdx_key"]
SECTION_CODES = KEY_CODES["umr_rc_sn"]


def normalize_code(code: Column | str) -> Column:
    """Cast a code to string, defaulting to '0' if it is null, empty or only spaces."""
    text = (col(code) if isinstance(code, str) else code).cast("string")
    return when(rtrim(text) != "", text).otherwise(MISSING_CODE)


def normalized_columns(*names: str) -> list[Column]:
    """Normalize the given code columns, preserving their names."""
    return [normalize_code(name).alias(name) for name in names]


def composite_key(umr: str, *codes: str) -> Column:
    """Concatenate the UMR and the normalized codes with '_'. A null UMR produces a null key."""
    separator = lit("_")
    return concat(
        umr, *(part for code in codes for part in (separator, normalize_code(code)))
    )


def contract_key() -> Column:
    """Build the six-part contract key from a claims row's code columns."""
    return composite_key(UMR, *CONTRACT_CODES)


def section_key(umr: str = UMR) -> Column:
    """Build the section key from a row's code columns. Access is granted per section."""
    return composite_key(umr, *SECTION_CODES)


def name_key(role: str) -> Column:
    """Build the join key that resolves a claims row's reported name and section to a party in the links table."""
    return concat(upper(REPORTED_NAME_COLUMNS[role]), lit("_"), section_key())


def broker() -> Column:
    """Extract the placing broker from a claims row's UMR prefix."""
    return substring(UMR, 1, BROKER_LENGTH)
