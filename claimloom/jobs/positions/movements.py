"""Monthly roll-forward of each contract's open claims."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from claimloom.functions.logic import is_true
from claimloom.functions.periods import month_range
from claimloom.functions.status import is_open
from claimloom.operators.claims import CLAIM_KEY_COLUMNS, get_latest_monthly_reports
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import read_table

MOVEMENTS = ("new_claims", "reopened_claims", "closed_claims")


def open_claim_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reopened, closed and open but unlisted claims per UMR and month, filling in missing months.

    A claim's status carries forward through months without a row. Gaps are filled per UMR rather than per claim,
    because the open claim count is the running total of the movements.
    """
    movements = checkpoint(
        _count_reported_movements(read_table(spark, data_dir, "claims"))
    )
    (end_month,) = movements.agg(add_months(F.max("reported_month"), 1)).first()

    umr_window = Window.partitionBy("umr").orderBy("reported_month")
    net_change = col("new_claims") + col("reopened_claims") - col("closed_claims")
    next_reported = coalesce(lead("reported_month").over(umr_window), lit(end_month))
    running_totals = movements.withColumns(
        {
            "open_after": F.sum(net_change).over(umr_window),
            "next_reported": next_reported,
        }
    )
    gap_filled = running_totals.withColumn(
        "month_start", explode(month_range(col("reported_month"), col("next_reported")))
    )

    has_rows = col("month_start") == col("reported_month")
    gap_filled = gap_filled.withColumns(
        {
            name: when(has_rows, col(name)).otherwise(0)
            for name in (*MOVEMENTS, "listed")
        }
    )
    open_before = col("open_after") - net_change
    unlisted_count = col("open_after") - col("listed")
    count_columns = (
        open_before.alias("open_before"),
        *MOVEMENTS,
        "open_after",
        unlisted_count.alias("unlisted_claims"),
    )
    return gap_filled.select("umr", "month_start", *count_columns)


def _count_reported_movements(claims: DataFrame) -> DataFrame:
    """Count the `MOVEMENTS` and the `listed` open claims for each UMR and month that has rows."""
    statuses = get_latest_monthly_reports(claims, is_open().alias("open"))
    statuses = statuses.withColumn(
        "was_open",
        lag("open").over(Window.partitionBy(*CLAIM_KEY_COLUMNS).orderBy("month_start")),
    )
    is_now_open = col("open")
    was_closed = is_true(~col("was_open"))
    return statuses.groupBy("umr", col("month_start").alias("reported_month")).agg(
        count_if(isnull("was_open")).alias("new_claims"),
        count_if(was_closed & is_now_open).alias("reopened_claims"),
        count_if(~was_closed & ~is_now_open).alias("closed_claims"),
        count_if(is_now_open).alias("listed"),
    )
