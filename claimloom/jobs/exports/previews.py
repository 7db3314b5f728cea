"""Preview export keys, files, billing, control totals and excluded rows without running the exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from claimloom.functions.keys import (
    CONTRACT_CODES,
    KEY_CODES,
    composite_key,
    contract_key,
    normalize_code,
)
from claimloom.model import Model, load_model
from claimloom.modes import STANDARD_MODES
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.billing import BILLING_SUMS, billing_totals, get_anchor_month
from claimloom.operators.files import (
    FILE_LABELS,
    with_export_paths,
    file_stem,
    number_file_names,
    with_export_key,
    with_label_names,
)
from claimloom.operators.joins import join_lookup
from claimloom.sources.catalogue import CATALOGUE
from claimloom.sources.parallelism import bounded_tasks
from claimloom.sources.tables import read_raw_table, read_table
from claimloom.vocabulary import (
    PERIOD,
    REPORTED_NAME_COLUMNS,
    ROLES,
    STORED_CONTRACT_KEY,
    UMR,
)

MODES = Batch.of(*STANDARD_MODES)

# These columns and the period determine a claims row's files in every mode, so rows can be pre-aggregated on them.
FILE_GROUPING_COLUMNS = (UMR, *CONTRACT_CODES, *REPORTED_NAME_COLUMNS.values())


def claim_export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the composite join keys for access, files and billing for every claims row."""
    keys = (composite_key(UMR, *codes).alias(name) for name, codes in KEY_CODES.items())
    normalized_codes = normalize_code("section_no").alias("sn"), normalize_code(
        "lloyds_cat_code"
    ).alias("cc")
    return read_table(spark, data_dir, "claims").select("id", *keys, *normalized_codes)


def billing_totals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current-month billing and all prior billing per standard mode and export key."""
    model = load_model(spark, data_dir)
    file_groups = (
        model.claims.select(*FILE_GROUPING_COLUMNS)
        .distinct()
        .withColumn("bdx_key", contract_key())
    )
    keyed_groups = with_export_key(
        MODES.fan_out(with_label_names(file_groups, model, MODES)), MODES
    )
    anchor_month = get_anchor_month(model.claims)
    totals = billing_totals(
        keyed_groups, model.billing, MODES, MODES.map(lambda _: anchor_month)
    )
    return totals.select(*_mode_columns(), "export_key", *BILLING_SUMS)


def file_manifest_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each standard mode would produce, with their file numbers and claims row counts."""
    model = load_model(spark, data_dir)
    with bounded_tasks(model.claims, len(MODES)):
        files = number_file_names(_list_file_names(model), MODES).select(
            "*", inline("entries")
        )
    return files.select(*_mode_columns(), *FILE_LABELS, "file_number", "claim_rows")


def numeric_column_totals(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = tuple(CATALOGUE)
) -> DataFrame:
    """Sum each selected decimal column per contract key and period, as control totals for an export."""
    claims = read_raw_table(spark, data_dir, "claims")
    decimal_columns = [
        field.name for field in claims.schema if isinstance(field.dataType, DecimalType)
    ]
    sums = (
        F.sum(name).alias(f"{name}_current_month_sum")
        for name in decimal_columns
        if name in columns
    )
    return claims.groupBy(contract_key().alias("bdx_key"), PERIOD).agg(
        count("*").alias("claim_rows"), *sums
    )


def unexportable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims rows that even an unrestricted export silently drops, with the first applicable reason."""
    model = load_model(spark, data_dir)
    has_status = isnotnull("bdx_status")
    contract_flags = model.contracts.groupBy("umr_rc_cc_sn").agg(
        bool_or(has_status).alias("has_status"),
        bool_or(has_status & isnotnull("umr_rc_sn")).alias("has_section"),
    )
    reason = (
        when(isnull("stored_key"), "no_stored_key")
        .when(isnull("has_status"), "unknown_contract")
        .when(~col("has_status"), "no_status")
        .when(~col("has_section"), "no_section")
        .when(isnull(PERIOD), "no_period")
    )
    claims = model.claims.select(
        "id", col(STORED_CONTRACT_KEY).alias("stored_key"), PERIOD
    )
    flagged_claims = join_lookup(
        claims, contract_flags, {"umr_rc_cc_sn": "stored_key"}, "left"
    )
    return flagged_claims.select(*claims.columns, reason.alias("reason")).where(
        isnotnull("reason")
    )


def _list_file_names(model: Model) -> DataFrame:
    """Return one row per mode and file name, with an `entries` array of its folders and their row counts."""
    file_groups = (
        model.claims.where(isnotnull(PERIOD))
        .groupBy(*FILE_GROUPING_COLUMNS, PERIOD)
        .count()
    )
    per_mode = _expand_by_mode(with_label_names(file_groups, model, MODES))
    # The collected lists stay small: one entry per folder, or one per period for a null file name.
    return (
        with_export_paths(with_export_key(per_mode, MODES), MODES)
        .groupBy(REQUEST_ID, *FILE_LABELS)
        .agg(F.sum("count").alias("claim_rows"))
        .repartitionByRange(REQUEST_ID, "file_name")
        .groupBy(REQUEST_ID, "file_name")
        .agg(
            collect_list(struct("period_folder", "group_folder", "claim_rows")).alias(
                "entries"
            )
        )
    )


def _expand_by_mode(df: DataFrame) -> DataFrame:
    """Fan out rows to each mode. In modes that split files by party name alone, deduplicate the names by file stem."""
    stem_columns = {role.lower(): f"{role.lower()}_stems" for role in ROLES}
    with_stems = df.withColumns(
        {
            stem_columns[column]: array_distinct(transform(column, file_stem))
            for column in stem_columns
        }
    )
    is_party_only_mode = MODES.where(
        lambda mode: mode.key.subject in ROLES and not mode.folder
    ).owns_row()
    party_columns = {
        column: when(is_party_only_mode, col(stem_columns[column])).otherwise(
            col(column)
        )
        for column in stem_columns
    }
    return MODES.fan_out(with_stems).withColumns(party_columns)


def _mode_columns() -> list[Column]:
    return [
        MODES.choose(lambda mode: lit(mode.export_by)).alias("export_by"),
        MODES.choose(lambda mode: lit(mode.folder)).alias("folder"),
    ]
