"""Aggregate billed amounts by export key."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    greatest,
    inline,
    isnotnull,
    last_day,
    lit,
    struct,
    when,
)

from claimloom.functions.keys import composite_key, normalize_code
from claimloom.functions.money import sum_amounts
from claimloom.functions.periods import (
    DEFAULT_ANCHOR_MONTH,
    MONTH_PARTITION_COLUMN,
    month_start,
)
from claimloom.functions.text import fold
from claimloom.modes import CONTRACT_MODE, NAMED_MODES, ExportMode
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.vocabulary import PERIOD, ROLES, UMR

BILLING_SUMS = ("current_month_sum", "previous_month_sum")

# Maps code column names in claims to their names in billing.
BILLING_CODES = {
    "risk_code": "risk_code",
    "lloyds_cat_code": "cat_code",
    "section_no": "section_no",
}

MATCH_FIELDS = ["rule", "match_key", "match_detail"]


class BillingMatch(NamedTuple):
    """Join key structs for the export and billing sides. Rows match when their `MATCH_FIELDS` are equal."""

    exported: Column
    billed: Column


def build_billing_match(rule: str) -> BillingMatch:
    """Build a named mode's join keys between billing and rows that have a UMR, `bdx_key` and `export_key`."""

    def build_join_key(key: Column, detail: Column | None = None) -> Column:
        fields = (
            lit(list(NAMED_MODES).index(rule)),
            key,
            lit("") if detail is None else detail,
        )
        return struct(*(field.alias(name) for field, name in zip(fields, MATCH_FIELDS)))

    subject, codes = NAMED_MODES[rule]
    bdx_key = col("bdx_key")
    export_key = col("export_key")
    if rule == CONTRACT_MODE:
        return BillingMatch(build_join_key(bdx_key), build_join_key(bdx_key))
    if subject in ROLES:
        return BillingMatch(
            build_join_key(bdx_key, fold(export_key)),
            build_join_key(bdx_key, fold(subject.lower())),
        )
    billing_code_cols = [BILLING_CODES[code] for code in codes]
    if subject == UMR:
        return BillingMatch(
            build_join_key(export_key),
            build_join_key(composite_key("umr", *billing_code_cols)),
        )
    return BillingMatch(
        build_join_key(col(UMR), export_key),
        build_join_key(col("umr"), normalize_code(*billing_code_cols)),
    )


def get_anchor_month(claims: DataFrame) -> date:
    """Return the month of the latest reporting period, which is treated as the current month."""
    return claims.agg(month_start(F.max(PERIOD))).first()[0] or DEFAULT_ANCHOR_MONTH


def get_anchor_months(df: DataFrame, requests: Batch) -> Batch[date]:
    """Return the anchor month of each request's rows. See `get_anchor_month`."""
    months_by_request = dict(
        df.groupBy(REQUEST_ID).agg(month_start(F.max(PERIOD))).collect()
    )
    return Batch(
        {
            request_id: months_by_request.get(request_id) or DEFAULT_ANCHOR_MONTH
            for request_id in requests.by_id
        }
    )


def billing_totals(
    df: DataFrame,
    billing: DataFrame,
    modes: Batch[ExportMode],
    anchor_months: Batch[date],
) -> DataFrame:
    """Sum billing for the anchor month and for all prior months, per request and non-null `export_key`."""
    anchored_df = df.withColumn("anchor", anchor_months.as_column("date"))
    return billing_totals_by(
        [REQUEST_ID], anchored_df, billing, modes, anchor_months.settings
    )


def billing_totals_by(
    group_cols: Sequence[str],
    df: DataFrame,
    billing: DataFrame,
    modes: Batch[ExportMode],
    anchor_months: list[date],
) -> DataFrame:
    """Compute `billing_totals` by `group_cols`. Each row's `anchor` must be within the range of `anchor_months`.

    Both sides are reduced before the join: the join keys of `df` are deduplicated to avoid double-counting transactions,
    and billing is pre-aggregated by month so a hot contract has only a few rows. Billing is scanned once for all modes.
    """
    rules = modes.map(lambda mode: mode.billing_rule)
    matches = {rule: build_billing_match(rule) for rule in rules.settings}
    match_cols = inline(array(rules.choose(lambda rule: matches[rule].exported)))
    export_keys = (
        df.where(isnotnull("export_key"))
        .select(*group_cols, "anchor", "export_key", match_cols)
        .distinct()
    )
    monthly_billing = _aggregate_monthly_billing(
        billing, [match.billed for match in matches.values()], anchor_months
    )
    month = col("month_start")
    anchor = col("anchor")
    amount = col("amount")
    return (
        export_keys.join(monthly_billing, MATCH_FIELDS, "left")
        .groupBy(*group_cols, "export_key")
        .agg(
            sum_amounts(when(month == anchor, amount)).alias("current_month_sum"),
            sum_amounts(when(month < anchor, amount)).alias("previous_month_sum"),
        )
    )


def _aggregate_monthly_billing(
    billing: DataFrame, join_keys: list[Column], anchor_months: list[date]
) -> DataFrame:
    """Sum `amount` by join key and month, dropping months after the last anchor and merging those before the first."""
    if MONTH_PARTITION_COLUMN in billing.columns:
        billing = billing.where(col(MONTH_PARTITION_COLUMN) <= max(anchor_months)).drop(
            MONTH_PARTITION_COLUMN
        )
    month_bucket = greatest(month_start(), add_months(lit(min(anchor_months)), -1))
    monthly_df = billing.where(
        col(PERIOD) <= last_day(lit(max(anchor_months)))
    ).withColumn("month_start", month_bucket)
    total = F.sum("amount").alias("amount")
    if len(join_keys) > 1:
        # Pre-aggregate, since the rows are replicated once per rule.
        monthly_df = monthly_df.groupBy(*monthly_df.drop(PERIOD, "amount").columns).agg(
            total
        )
    keyed_df = monthly_df.select(inline(array(*join_keys)), "month_start", "amount")
    return keyed_df.groupBy(*MATCH_FIELDS, "month_start").agg(total)
