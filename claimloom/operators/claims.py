"""Filter and aggregate claims."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, isnotnull, isnull, when

from claimloom.arguments import Dates
from claimloom.functions.keys import contract_key
from claimloom.functions.logic import any_of
from claimloom.functions.periods import MONTH_PARTITION_COLUMN, month_start
from claimloom.functions.status import is_open, is_reserved, matches_option
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.joins import join_lookup, semi_join_dense
from claimloom.operators.ranking import last_per_key
from claimloom.vocabulary import PERIOD, STORED_CONTRACT_KEY, UMR

# A claim is reported every period, and any report can be resubmitted or corrected.
CLAIM_KEY_COLUMNS = ("umr", "claim_reference")
REPORT_ORDER = (PERIOD, "modified_on", "id")

# Join keys between claims and contracts.
CONTRACT_JOIN_KEYS = {"umr_rc_cc_sn": STORED_CONTRACT_KEY}


def arrived_since(start_date: date) -> Column:
    """Build a predicate for rows loaded or modified on or after `start_date`. Undated rows count as pre-existing."""
    return isnotnull("modified_on") & (col("modified_on").cast("date") >= start_date)


def filter_date_span(claims: DataFrame, date_filters: Sequence[Dates]) -> DataFrame:
    """Filter claims to the overall range of the date filters. The result is exact for a single filter.

    The predicates are pushed down to the scan, with partition pruning if the table is partitioned by month.
    """
    dates_by_type = defaultdict(set)
    for filter_type, filter_dates in (
        date_filter.deciding for date_filter in date_filters
    ):
        dates_by_type[filter_type].update(filter_dates)
    if None in dates_by_type:
        return claims

    def build_predicate(filter_type: str, date_col: Column, dates: set[date]) -> Column:
        return (
            date_col.isin(sorted(dates))
            if filter_type == "periods"
            else date_col.between(min(dates), max(dates))
        )

    if (
        MONTH_PARTITION_COLUMN in claims.columns
        and "modified_range" not in dates_by_type
    ):
        months_by_type = {
            filter_type: {day.replace(day=1) for day in dates}
            for filter_type, dates in dates_by_type.items()
        }
        claims = claims.where(
            any_of(
                build_predicate(
                    filter_type,
                    col(MONTH_PARTITION_COLUMN),
                    months_by_type[filter_type],
                )
                for filter_type in dates_by_type
            )
        )
    return claims.where(
        any_of(
            build_predicate(
                filter_type,
                _date_filter_column(filter_type),
                dates_by_type[filter_type],
            )
            for filter_type in dates_by_type
        )
    )


def filter_claims_in_scope(
    claims: DataFrame, contracts: DataFrame, date_filters: Batch[Dates]
) -> DataFrame:
    """Return each request's claims that pass its date filter and match one of its `contracts` on the stored key."""
    contract_keys = contracts.select(REQUEST_ID, "umr_rc_cc_sn").distinct()
    filtered_claims = filter_date_span(claims, date_filters.settings)
    if len(date_filters) == 1:
        return date_filters.fan_out(
            semi_join_dense(filtered_claims, contract_keys, CONTRACT_JOIN_KEYS)
        )
    joined_df = join_lookup(
        filtered_claims, contract_keys, CONTRACT_JOIN_KEYS, copies=len(date_filters)
    )
    return (
        joined_df
        if len(date_filters.settings) == 1
        else _filter_request_dates(joined_df, date_filters)
    )


def filter_contract_status(
    claims: DataFrame, contracts: DataFrame, status: str
) -> DataFrame:
    """Keep claims whose stored key matches a contract with the given status: 'Active', 'Inactive' or 'All' (either)."""
    contract_keys = (
        contracts.where(matches_option("bdx_status", status))
        .select("umr_rc_cc_sn")
        .distinct()
    )
    return join_lookup(claims, contract_keys, CONTRACT_JOIN_KEYS, "left_semi")


def status_columns() -> list[Column]:
    """Return expressions for a claim's computed `contract_key` and its `reserved` and `open` flags."""
    return [
        contract_key().alias("contract_key"),
        is_reserved().alias("reserved"),
        is_open().alias("open"),
    ]


def select_status_flags(claims: DataFrame, *columns: str) -> DataFrame:
    """Select `status_columns` and the given columns from claims with a non-null UMR."""
    return claims.where(isnotnull(UMR)).select(*status_columns(), *columns)


def aggregate_status_flags(flags_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `reserved` and `open` with a logical OR by contract key and `group_cols`. Safe to re-aggregate."""
    return flags_df.groupBy("contract_key", *group_cols).agg(
        *(bool_or(flag).alias(flag) for flag in ("reserved", "open"))
    )


def select_claim_reports(claims: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `CLAIM_KEY_COLUMNS`, `REPORT_ORDER` and `columns` from rows with a non-null claim key and period."""
    valid_claims = claims.where(
        isnotnull(UMR) & isnotnull("claim_reference") & isnotnull(PERIOD)
    )
    return valid_claims.select(
        col(UMR).alias("umr"), "claim_reference", *REPORT_ORDER, *columns
    )


def get_latest_monthly_reports(claims: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest report per claim and `month_start`. Per-claim window partitions over the result are small."""
    reports = select_claim_reports(claims, month_start().alias("month_start"), *columns)
    return last_per_key(reports, [*CLAIM_KEY_COLUMNS, "month_start"], REPORT_ORDER)


def get_latest_reports(claims: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest report for each claim, which represents its current state."""
    return last_per_key(
        select_claim_reports(claims, *columns), CLAIM_KEY_COLUMNS, REPORT_ORDER
    )


def _filter_request_dates(df: DataFrame, date_filters: Batch[Dates]) -> DataFrame:
    """Semi-join each request's rows to its date ranges, treating each listed period as a single-day range."""

    def get_date_ranges(date_filter: Dates) -> list[tuple]:
        filter_type, dates = date_filter.deciding
        return (
            [(filter_type, day, day) for day in dates]
            if filter_type == "periods"
            else [(filter_type, *(dates or (None, None)))]
        )

    ranges_df = date_filters.as_table(
        df.sparkSession, get_date_ranges, _kind="string", _first="date", _last="date"
    )
    date_col = when(
        col("_kind") == "modified_range", _date_filter_column("modified_range")
    ).otherwise(col(PERIOD))
    in_range = isnull("_kind") | date_col.between(col("_first"), col("_last"))
    broadcast_ranges = broadcast(ranges_df.withColumnRenamed(REQUEST_ID, "_request"))
    return df.join(
        broadcast_ranges, (col(REQUEST_ID) == col("_request")) & in_range, "left_semi"
    )


def _date_filter_column(filter_type: str) -> Column:
    return (
        col("modified_on").cast("date")
        if filter_type == "modified_range"
        else col(PERIOD)
    )
