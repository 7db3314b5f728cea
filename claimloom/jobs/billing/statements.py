"""Monthly billing statements and reconciliation against reported claims."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from claimloom.functions.keys import CONTRACT_CODES, contract_key
from claimloom.functions.logic import is_true
from claimloom.functions.money import sum_amounts, null_to_zero
from claimloom.functions.periods import month_start, month_range
from claimloom.functions.text import fold
from claimloom.model import Model, load_model
from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.operators.parties import with_party_names
from claimloom.sources.tables import read_table
from claimloom.vocabulary import MONEY_TOTAL, PERIOD, REPORTED_NAME_COLUMNS, ROLES, UMR


def billing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly billing per contract key, with a running total of prior months."""
    monthly_df = (
        read_table(spark, data_dir, "billing")
        .where(isnotnull("bdx_key") & isnotnull(PERIOD))
        .groupBy("bdx_key", month_start().alias("billed_month"))
        .agg(count("*").alias("transactions"), sum_amounts("amount").alias("amount"))
    )
    # The window runs over one row per billed month. Each row is then exploded to fill the gap until the next one.
    month_window = Window.partitionBy("bdx_key").orderBy("billed_month")
    next_billed = coalesce(
        lead("billed_month").over(month_window), add_months("billed_month", 1)
    )
    cumulative_df = monthly_df.withColumns(
        {"to_date": F.sum("amount").over(month_window), "next_billed": next_billed}
    )
    gap_filled_df = cumulative_df.withColumn(
        "month_start", explode(month_range(col("billed_month"), col("next_billed")))
    )

    def get_current_month_value(column: str) -> Column:
        return null_to_zero(
            when(col("month_start") == col("billed_month"), col(column))
        )

    return gap_filled_df.select(
        "bdx_key",
        "month_start",
        get_current_month_value("transactions").alias("transactions"),
        get_current_month_value("amount").alias("current_month_sum"),
        (col("to_date") - get_current_month_value("amount"))
        .cast(MONEY_TOTAL)
        .alias("previous_month_sum"),
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claims with billing per contract key and month, flagging mismatches as 'unbilled' or 'unreported'."""
    model = load_model(spark, data_dir)
    month = month_start().alias("month_start")
    claims_df = model.claims.where(isnotnull(UMR))
    billing_df = model.billing.where(isnotnull("bdx_key"))
    reported_df = claims_df.select(
        contract_key().alias("bdx_key"), month, lit(False).alias("is_billing")
    )
    billed_df = billing_df.select(
        "bdx_key", month, lit(True).alias("is_billing"), "amount"
    )
    outcome = (
        when(col("transactions") == 0, "unbilled")
        .when(col("claim_rows") == 0, "unreported")
        .otherwise("matched")
    )
    monthly_df = (
        reported_df.unionByName(billed_df, allowMissingColumns=True)
        .where(isnotnull("month_start"))
        .groupBy("bdx_key", "month_start")
        .agg(
            count_if(~col("is_billing")).alias("claim_rows"),
            count_if("is_billing").alias("transactions"),
            sum_amounts("amount").alias("billed_amount"),
        )
        .withColumn("outcome", outcome)
    )
    billable_df = model.contracts.groupBy("umr_rc_cc_sn").agg(
        bool_or(is_true("billing_status")).alias("billable")
    )
    return join_lookup(monthly_df, billable_df, {"umr_rc_cc_sn": "bdx_key"}, "left")


def unattributed_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the billing that exports by TPA, coverholder or underwriter can't attribute, per billed name and reason."""
    model = load_model(spark, data_dir)
    grouped_billing = model.billing.groupBy(
        "bdx_key", isnull(PERIOD).alias("undated"), *(role.lower() for role in ROLES)
    )
    totals_df = grouped_billing.agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    role_structs = (
        struct(lit(role).alias("party_role"), col(role.lower()).alias("billed_name"))
        for role in ROLES
    )
    reason = (
        when(col("undated"), "no_period")
        .when(isnull("parties"), "no_claims")
        .when(isnull("billed_name"), "no_name")
        .when(
            ~array_contains(
                "parties", _party_struct(col("party_role"), col("billed_name"))
            ),
            "other_name",
        )
    )
    return (
        join_skewed(totals_df, _collect_contract_parties(model), ["bdx_key"], "left")
        .select("*", inline(array(*role_structs)))
        .groupBy("party_role", "billed_name", reason.alias("reason"))
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_amounts("amount").alias("amount"),
        )
        .where(isnotnull("reason"))
    )


def _collect_contract_parties(model: Model) -> DataFrame:
    """Collect the resolved `parties` for each `bdx_key` with claims. The party directory bounds the array size."""
    claims_df = model.claims.select(
        UMR, *CONTRACT_CODES, *REPORTED_NAME_COLUMNS.values()
    ).distinct()
    for role in ROLES:
        claims_df = with_party_names(claims_df, model, role)
    names_by_role = create_map(
        *(entry for role in ROLES for entry in (lit(role), role.lower()))
    )
    return (
        claims_df.select(
            contract_key().alias("bdx_key"),
            explode(names_by_role).alias("role", "names"),
        )
        .withColumn("name", explode_outer("names"))
        .groupBy("bdx_key")
        .agg(collect_set(_party_struct(col("role"), col("name"))).alias("parties"))
    )


def _party_struct(role: Column, name: Column) -> Column:
    return struct(role.alias("role"), fold(name).alias("name"))
