"""Schemas and readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.catalogue import CATALOGUE, DATE, MONEY, INTEGER, TEXT
from claimloom.vocabulary import PERIOD, STORED_CONTRACT_KEY, STORED_SECTION_KEY

ID = "bigint"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp_ntz"

_LINK_SECTION_COLUMNS = {
    "umr": TEXT,
    "risk_code": TEXT,
    "section_no": TEXT,
    STORED_SECTION_KEY: TEXT,
}

# The raw arguments of a report call, as sent by the caller.
CALL_ARGUMENTS = {
    "kind": TEXT,
    "user_role": TEXT,
    "role_value": TEXT,
    "uw_option": TEXT,
    "umr_criteria": TEXT,
    "parameter_list": TEXT,
    "flag_list": TEXT,
    "column_list": TEXT,
    "group_by": TEXT,
    "export_by": TEXT,
    "group_by_selection": TEXT,
    "fcp_status": TEXT,
    "reserve": TEXT,
    "claim_status": TEXT,
    "page_no": INTEGER,
    "page_size": INTEGER,
    "search_text": TEXT,
    "sort_by": TEXT,
}

SCHEMAS = {
    "claims": {
        "id": ID,
        "modified_on": TIMESTAMP,
        STORED_SECTION_KEY: TEXT,
        STORED_CONTRACT_KEY: TEXT,
        **CATALOGUE,
    },
    "contracts": {
        "id": ID,
        "created_on": TIMESTAMP,
        "modified_on": TIMESTAMP,
        "umr": TEXT,
        "bdx_status": BOOLEAN,
        "fcp_status": BOOLEAN,
        "risk_code": TEXT,
        "section_no": TEXT,
        "cat_code": TEXT,
        "umr_rc_cc_sn": TEXT,
        "umr_rc_sn": TEXT,
        "billing_status": BOOLEAN,
        "currency_type": TEXT,
        "fcp_start_date": DATE,
    },
    "integrity_results": {
        "data_row_id": ID,
        "critical_error_flag": BOOLEAN,
        "non_critical_flag": BOOLEAN,
    },
    "billing": {
        "umr": TEXT,
        "risk_code": TEXT,
        "cat_code": TEXT,
        "section_no": TEXT,
        "bdx_key": TEXT,
        "tpa": TEXT,
        "coverholder": TEXT,
        "underwriter": TEXT,
        PERIOD: DATE,
        "amount": MONEY,
    },
    "tpa_parties": {"id": ID, "parent_id": ID, "tpa": TEXT},
    "coverholder_parties": {"id": ID, "parent_id": ID, "coverholder": TEXT},
    "underwriter_parties": {"id": ID, "parent_id": ID, "underwriter": TEXT},
    "tpa_links": {
        "rls_tpa_id": ID,
        **_LINK_SECTION_COLUMNS,
        "tpa_umr_risk_section": TEXT,
    },
    "coverholder_links": {
        "rls_coverholder_id": ID,
        **_LINK_SECTION_COLUMNS,
        "coverholder_umr_risk_section": TEXT,
    },
    "underwriter_links": {
        "rls_underwriter_id": ID,
        **_LINK_SECTION_COLUMNS,
        "is_lead": BOOLEAN,
    },
    "requests": {"request_id": ID, "requested_at": TIMESTAMP, **CALL_ARGUMENTS},
    "saved_requests": {"request_id": ID, **CALL_ARGUMENTS},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(table_schema(table)).parquet(table_path(data_dir, table))


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, table))


def read_verified_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate a source table's schema, then read it with `read_table`.

    Raises `SchemaMismatchError` for a mistyped column or a missing one, which would otherwise read as all nulls.
    """
    actual_types = {
        name.lower(): data_type
        for name, data_type in read_raw_table(spark, data_dir, table).dtypes
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in SCHEMAS[table].items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, table)
