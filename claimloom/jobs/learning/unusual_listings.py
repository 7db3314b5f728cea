"""Detect monthly listings that are outliers for their contract and should be reviewed before export.

Scoring is point-in-time: it only uses data up to the listing's month, so later months never change a result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    isnull,
    lit,
    log,
    percentile,
    sinh,
    split,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from claimloom.functions.keys import normalize_code
from claimloom.functions.money import sum_amounts, null_to_zero
from claimloom.functions.periods import month_start
from claimloom.model import load_model
from claimloom.operators.claims import REPORT_ORDER
from claimloom.operators.joins import join_lookup
from claimloom.operators.ranking import last_per_key
from claimloom.sources.scratch import stage
from claimloom.vocabulary import UMR

LISTING_KEY = ("umr", "month_start")
MEASURES = ("claim_rows", "paid", "reserves", "billed")

# Weight of the peer variance, as an equivalent number of listings, when shrinking a contract's variance towards it.
PEER_WEIGHT = 6
# Volatility floor, so that a change of about 10% is normal even for a contract with zero variance.
MIN_VOLATILITY = 0.1


def unusual_bordereaux(
    spark: SparkSession, data_dir: str, threshold: float = 3.5, history: int = 6
) -> DataFrame:
    """Score each listing's row count, payments, reserves and billing against a baseline, and flag the outliers.

    The baseline is the median of the contract's last `history` listings. A longer lookback window is more stable,
    while a shorter one tracks a growing contract more closely.
    """
    model = load_model(spark, data_dir)
    return score_listings(
        aggregate_listing_measures(model.claims, model.billing), threshold, history
    )


def aggregate_listing_measures(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate the `MEASURES` for each `umr`, `month_start` and `currency` that has claims rows.

    Claims are deduplicated to their latest report per month. Rows without a reference are deduplicated by amounts.
    """
    month = month_start().alias("month_start")
    reports = claims.select(
        col(UMR).alias("umr"),
        month,
        normalize_code("settlement_currency").alias("currency"),
        "claim_reference",
        *REPORT_ORDER,
        (
            null_to_zero("paid_this_month_indemnity")
            + null_to_zero("paid_this_month_fees")
        ).alias("paid"),
        (null_to_zero("reserve_indemnity") + null_to_zero("reserve_fees")).alias(
            "reserves"
        ),
    ).withColumn(
        "amounts",
        when(isnull("claim_reference"), struct("currency", "paid", "reserves")),
    )
    latest_reports = last_per_key(
        reports, [*LISTING_KEY, "claim_reference", "amounts"], REPORT_ORDER
    )

    # The currency is the second-to-last segment of a contract key.
    billed_currency = normalize_code(
        try_element_at(split("bdx_key", "_"), lit(-2))
    ).alias("currency")
    billed_amounts = billing.select(
        "umr", month, billed_currency, col("amount").alias("billed")
    )
    return (
        latest_reports.withColumn("claim_rows", lit(1))
        .unionByName(billed_amounts, allowMissingColumns=True)
        .dropna(subset=list(LISTING_KEY))
        .groupBy(*LISTING_KEY, "currency")
        .agg(
            count("claim_rows").alias("claim_rows"),
            *(sum_amounts(name).alias(name) for name in MEASURES[1:]),
        )
        .where(col("claim_rows") > 0)
    )


def score_listings(
    listing_measures: DataFrame, threshold: float, history: int
) -> DataFrame:
    """Return each listing's `score`, `needs_review` and `unusual_measures`, along with its most anomalous measure.

    That measure is described by `currency`, `measure`, `value` and the baseline `usual_value`. `compared_with` gives
    the baseline's source: the contract's 'history' or, for its first listing in a currency, its 'peers' (the other
    first listings to date). The score is the largest absolute deviation, standardized by the blended contract and
    peer volatility. A listing with neither history nor peers scores 0.
    """
    deviations = stage(_compute_deviations(stage(listing_measures), history))
    squared_dev = col("surprise") ** 2
    has_history = col("compared_with") == "history"
    with_peer_variance = _add_leave_one_out_mean(
        deviations, ["measure", "compared_with"], squared_dev, "peer_variance"
    )

    prior_window = _contract_history_window().rowsBetween(Window.unboundedPreceding, -1)
    contract_squared_dev = when(has_history, squared_dev)
    variance = (
        null_to_zero(F.sum(contract_squared_dev).over(prior_window))
        + PEER_WEIGHT * null_to_zero("peer_variance")
    ) / (count(contract_squared_dev).over(prior_window) + PEER_WEIGHT)
    score = F.round(
        F.abs("surprise") / sqrt(greatest(variance, lit(MIN_VOLATILITY**2))), 3
    )

    scored_measure = struct(
        "score", "currency", "measure", "value", "usual_value", "compared_with"
    )
    outliers = (
        F.max(when((col("measure") == name) & (col("score") > threshold), name))
        for name in MEASURES
    )
    return (
        with_peer_variance.withColumn("score", score)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max(scored_measure).alias("figure"),
            concat_ws(",", *outliers).alias("unusual_measures"),
        )
        .select(*LISTING_KEY, "figure.*", "unusual_measures")
        .withColumn("needs_review", col("score") > threshold)
    )


def _compute_deviations(listing_measures: DataFrame, history: int) -> DataFrame:
    """Unpivot the measures and compute each value's deviation from its baseline.

    The asinh scale is logarithmic for large amounts and linear below the currency's typical amount, so that minor
    changes on small contracts aren't flagged and currencies are comparable.
    """
    measure_columns = [col(name).cast("double") for name in MEASURES]
    unpivoted = listing_measures.unpivot(
        [*LISTING_KEY, "currency"], measure_columns, "measure", "value"
    )
    unpivoted = _add_leave_one_out_mean(
        unpivoted, ["currency", "measure"], log(F.abs("value")), "log_unit"
    )

    scale = exp(null_to_zero("log_unit"))
    rolling_median = percentile("value", 0.5).over(
        _contract_history_window().rowsBetween(-history, -1)
    )
    scaled = stage(
        unpivoted.withColumns(
            {"level": asinh(col("value") / scale), "own_usual": rolling_median}
        )
    )
    is_first = isnull("own_usual")
    scaled = _add_leave_one_out_mean(
        scaled, ["measure"], when(is_first, col("level")), "peer_level"
    )

    baseline_level = coalesce(asinh(col("own_usual") / scale), "peer_level", "level")
    return scaled.select(
        *LISTING_KEY,
        "currency",
        "measure",
        "value",
        F.round(sinh(baseline_level) * scale, 2).alias("usual_value"),
        when(is_first, "peers").otherwise("history").alias("compared_with"),
        (col("level") - baseline_level).alias("surprise"),
    )


def _add_leave_one_out_mean(
    df: DataFrame, group_columns: list[str], value: Column, output_column: str
) -> DataFrame:
    """Add the group's cumulative mean by month, excluding the current row so an outlier can't bias its own baseline."""
    monthly_totals = df.groupBy(*group_columns, "month_start").agg(
        F.sum(value).alias("total"), count(value).alias("counted")
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("month_start")
    running_totals = monthly_totals.withColumns(
        {
            column: F.sum(column).over(cumulative_window)
            for column in ("total", "counted")
        }
    )
    mean = try_divide(
        col("total") - null_to_zero(value),
        col("counted") - value.isNotNull().cast("int"),
    )
    return (
        join_lookup(df, running_totals, [*group_columns, "month_start"])
        .withColumn(output_column, mean)
        .drop("total", "counted")
    )


def _contract_history_window() -> WindowSpec:
    """Return a window per contract, currency and measure. Partitions are small, with at most one row per month."""
    return Window.partitionBy("umr", "currency", "measure").orderBy("month_start")
