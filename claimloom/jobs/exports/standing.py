"""Standing (predefined) exports. Each overwrites its own table in the `export` schema and returns the written rows.

An export of a party's own business selects no other parties, so it does not need `enforce_access`. Disabling it also
retains an underwriter's following lines, and sections whose link has a stale stored key.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.arguments import Caller, Dates, Selection, SeverityFilter
from claimloom.model import load_model
from claimloom.modes import CONTRACT_MODE, ExportMode
from claimloom.plans.export import ExportRequest, run_export
from claimloom.sources.catalogue import EXPORTABLE_COLUMNS
from claimloom.sources.export_store import StoredExport
from claimloom.sources.published import output_folder
from claimloom.vocabulary import (
    ADMIN,
    BROKER,
    COVERHOLDER,
    PERIOD,
    STORED_CONTRACT_KEY,
    TPA,
    UMR,
    UNDERWRITER,
)

IDENTIFYING_COLUMNS = ("coverholder_name", "tpa_name", UMR, PERIOD, "claim_reference")

BY_UMR = ExportRequest(
    Caller(ADMIN),
    columns=[
        *IDENTIFYING_COLUMNS,
        "risk_code",
        "section_no",
        "settlement_currency",
        "claim_status",
        "paid_this_month_indemnity",
        "reserve_indemnity",
        "total_incurred",
    ],
    mode=ExportMode("umr"),
)

BY_CATASTROPHE = ExportRequest(
    Caller(ADMIN),
    columns=[
        *IDENTIFYING_COLUMNS,
        "settlement_currency",
        "loss_description",
        "date_of_loss_from",
        "lloyds_cat_code",
        "catastrophe_name",
        "total_incurred",
        "notes",
    ],
    mode=ExportMode("lloyds_cat_code", folder=UNDERWRITER),
    dates=Dates(periods=[date(2024, 7, 31), date(2024, 8, 31), date(2024, 9, 30)]),
)


def export_by_umr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all claims, with one file per coverholder, UMR and period."""
    return _run_standing_export(spark, data_dir, output_dir, "by_umr", BY_UMR)


def export_by_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all exportable columns into TPA folders, with one file per contract key and period."""
    request = ExportRequest(
        Caller(ADMIN),
        columns=EXPORTABLE_COLUMNS,
        mode=ExportMode(CONTRACT_MODE, folder=TPA),
    )
    return _run_standing_export(spark, data_dir, output_dir, "by_contract", request)


def export_by_catastrophe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a quarter's claims into each underwriter's folder, with one file per catastrophe code and period."""
    return _run_standing_export(
        spark, data_dir, output_dir, "by_catastrophe", BY_CATASTROPHE
    )


def export_for_tpa(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rows that a TPA reported on its active, lead-backed sections, by risk code in coverholder folders."""
    fee_columns = ["paid_this_month_fees", "reserve_fees", "paid_this_month_tpa_fees"]
    request = ExportRequest(
        Caller(TPA, ["Quorvane"]),
        columns=[
            *IDENTIFYING_COLUMNS,
            "risk_code",
            "claim_status",
            *fee_columns,
            "claims_examiner",
        ],
        mode=ExportMode("umr-risk_code", folder=COVERHOLDER),
        status="Active",
        enforce_access=False,
    )
    return _run_standing_export(spark, data_dir, output_dir, "for_tpa", request)


def export_for_coverholder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rows on a coverholder's sections, regardless of who reported them, split by resolved coverholder."""
    policy_columns = ["certificate_reference", "insured_full_name"]
    request = ExportRequest(
        Caller(COVERHOLDER, ["Brelwick"]),
        columns=[
            *IDENTIFYING_COLUMNS,
            *policy_columns,
            "date_of_loss_from",
            "claim_status",
            "total_incurred",
        ],
        mode=ExportMode("coverholder"),
        enforce_access=False,
    )
    return _run_standing_export(spark, data_dir, output_dir, "for_coverholder", request)


def export_for_underwriter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the claims on an underwriter's active lead and following lines, with one file per alias."""
    amount_columns = ["settlement_currency", "reserve_indemnity", "total_incurred"]
    request = ExportRequest(
        Caller(UNDERWRITER, ["Tavrenne"]),
        columns=[
            *IDENTIFYING_COLUMNS,
            *amount_columns,
            "refer_to_underwriters",
            "year_of_account",
        ],
        mode=ExportMode("underwriter"),
        status="Active",
        enforce_access=False,
    )
    return _run_standing_export(spark, data_dir, output_dir, "for_underwriter", request)


def export_following_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the claims on which an underwriter follows another's lead, in a folder for each coverholder."""
    request = ExportRequest(
        Caller(UNDERWRITER, ["Tavrenne"], uw_option="Follow"),
        columns=[
            *IDENTIFYING_COLUMNS,
            "settlement_currency",
            "claim_status",
            "total_incurred",
        ],
        mode=ExportMode(folder=COVERHOLDER),
    )
    return _run_standing_export(spark, data_dir, output_dir, "following_lines", request)


def export_with_enforced_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one TPA's rows for a coverholder, restricted to the coverholder's own sections."""
    request = ExportRequest(
        Caller(COVERHOLDER, ["Brelwick"]),
        columns=[
            *IDENTIFYING_COLUMNS,
            "risk_code",
            "section_no",
            "claim_status",
            "lloyds_cat_code",
            "total_incurred",
        ],
        mode=ExportMode("umr-risk_code-lloyds_cat_code-section_no"),
        selection=Selection(tpas=["Quorvane"]),
    )
    return _run_standing_export(
        spark, data_dir, output_dir, "with_enforced_access", request
    )


def export_recent_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rows inserted or updated during a quarter on active contracts, with one file per period."""
    change_columns = ["change_this_month_indemnity", "change_this_month_fees"]
    request = ExportRequest(
        Caller(ADMIN),
        columns=[
            *IDENTIFYING_COLUMNS,
            "claim_status",
            *change_columns,
            "total_incurred",
        ],
        status="Active",
        dates=Dates(modified_range=[date(2024, 7, 1), date(2024, 9, 30)]),
    )
    return _run_standing_export(spark, data_dir, output_dir, "recent_changes", request)


def export_inactive_by_broker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the claims on inactive contracts, with one folder per broker and one file per period."""
    closure_columns = ["binder_contract_expiry", "claim_status", "date_closed"]
    request = ExportRequest(
        Caller(ADMIN),
        columns=[
            *IDENTIFYING_COLUMNS,
            *closure_columns,
            "reserve_indemnity",
            "total_incurred",
        ],
        mode=ExportMode(folder=BROKER),
        status="Inactive",
    )
    return _run_standing_export(
        spark, data_dir, output_dir, "inactive_by_broker", request
    )


def export_clean_sections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the active sections that passed their integrity checks, split by section number."""
    section_columns = [UMR, "risk_code", "section_no"]
    request = ExportRequest(
        Caller(ADMIN),
        columns=[
            *IDENTIFYING_COLUMNS,
            *section_columns,
            "claim_status",
            "total_incurred",
        ],
        mode=ExportMode("section_no"),
        status="Active",
        severity=SeverityFilter(group_by=section_columns, critical=0, non_critical=0),
    )
    return _run_standing_export(spark, data_dir, output_dir, "clean_sections", request)


def export_errors_by_tpa(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full history of every claim with an integrity error, split by the TPA responsible for fixing it."""
    date_columns = ["risk_inception_date", "date_of_loss_from"]
    amount_columns = [
        "reserve_indemnity",
        "total_incurred_indemnity",
        "total_incurred_fees",
        "total_incurred",
    ]
    request = ExportRequest(
        Caller(ADMIN),
        columns=[*IDENTIFYING_COLUMNS, *date_columns, "claim_status", *amount_columns],
        mode=ExportMode("tpa"),
        severity=SeverityFilter(
            group_by=[UMR, "claim_reference"], critical=1, non_critical=1
        ),
    )
    return _run_standing_export(spark, data_dir, output_dir, "errors_by_tpa", request)


def export_by_class_of_business(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_id: str = "3f2a77b1-0c4e-4d19-9b6a-52e8d07c41af",
) -> DataFrame:
    """Export checked contracts with no critical errors, split by catastrophe, with one folder per class of business."""
    loss_columns = ["class_of_business", "cause_of_loss", "lloyds_cat_code"]
    request = ExportRequest(
        Caller(ADMIN),
        columns=[
            *IDENTIFYING_COLUMNS,
            *loss_columns,
            "settlement_currency",
            "claim_status",
            "total_incurred",
        ],
        mode=ExportMode("umr-lloyds_cat_code", folder="class_of_business"),
        severity=SeverityFilter(
            group_by=[STORED_CONTRACT_KEY], critical=0, non_critical=1
        ),
    )
    return _run_standing_export(spark, data_dir, output_dir, export_id, request)


def _run_standing_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    request: ExportRequest,
) -> DataFrame:
    return run_export(
        load_model(spark, data_dir),
        request,
        StoredExport(output_folder(spark, output_dir), name),
    )
