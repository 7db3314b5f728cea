"""Integrity check results by section, flag setting and TPA."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from claimloom.functions.keys import SECTION_CODES, name_key, normalize_code
from claimloom.functions.money import null_to_zero
from claimloom.functions.periods import month_start
from claimloom.functions.severity import (
    INCLUDED_LEVELS_BY_FLAGS,
    LEVEL_NAMES,
    severity_label,
    severity_level,
)
from claimloom.model import load_model
from claimloom.operators.parties import explode_party_names
from claimloom.operators.severity import (
    raw_group_key,
    get_row_severity_levels,
    get_worst_integrity_flags,
)
from claimloom.vocabulary import PERIOD, TPA, UMR

# Grouping columns for the common grains at which an export evaluates severity.
GRAINS = {
    "umr": (UMR,),
    "section": (UMR, *SECTION_CODES),
    "claim": (UMR, "claim_reference"),
}


def section_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst integrity result and its severity label for each UMR, risk code and section as reported."""
    model = load_model(spark, data_dir)
    worst_flags = get_worst_integrity_flags(
        model.claims, model.integrity_results, GRAINS["section"]
    )
    return worst_flags.withColumnRenamed(UMR, "umr").withColumn(
        "severity", severity_label(severity_level())
    )


def severity_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claim rows an export would include for each grain and each setting of the two severity flags."""
    model = load_model(spark, data_dir)
    groups = create_map(
        *(
            entry
            for grain, columns in GRAINS.items()
            for entry in (lit(grain), raw_group_key(columns))
        )
    )
    # A row can match several groups, so its severity levels are stored as a bitmask.
    counts_by_level_mask = (
        model.claims.join(
            get_row_severity_levels(model.integrity_results), "id", "left"
        )
        .select(explode(groups).alias("grain", "group"), "level")
        .groupBy("grain", "group")
        .agg(count("*").alias("rows"), F.max("level").alias("level"))
        .groupBy("grain", transform("group", normalize_code))
        .agg(
            F.sum("rows").alias("rows"),
            bit_or(expr("shiftleft(1, level)")).alias("levels"),
        )
        .groupBy("grain", "levels")
        .agg(F.sum("rows").alias("rows"))
    )

    def build_option_count(grain: str, flags: tuple[int | None, int | None]) -> Column:
        is_included = col("grain") == grain
        if flags in INCLUDED_LEVELS_BY_FLAGS:
            is_included &= (
                col("levels").bitwiseAND(
                    sum(1 << level for level in INCLUDED_LEVELS_BY_FLAGS[flags])
                )
                != 0
            )
        return struct(
            lit(grain).alias("grain"),
            lit(flags[0]).cast("int").alias("critical_option"),
            lit(flags[1]).cast("int").alias("non_critical_option"),
            null_to_zero(F.sum(when(is_included, col("rows")))).alias("claim_rows"),
        )

    # A single global aggregation over this small DataFrame returns every option, even those that match no rows.
    flag_settings = [
        *(flags for flags, levels in INCLUDED_LEVELS_BY_FLAGS.items() if levels),
        (None, None),
    ]
    options = array(
        *(
            build_option_count(grain, flags)
            for grain in GRAINS
            for flags in flag_settings
        )
    )
    return counts_by_level_mask.agg(options.alias("options")).select(inline("options"))


def tpa_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per TPA and month that are unchecked, clean, or have minor or critical errors."""
    model = load_model(spark, data_dir)
    counts = (
        model.claims.where(isnotnull(PERIOD))
        .join(get_row_severity_levels(model.integrity_results), "id", "left")
        .groupBy(
            name_key(TPA).alias("name_key"), month_start().alias("month_start"), "level"
        )
        .count()
    )
    level_count_columns = (
        null_to_zero(F.sum(when(col("level").eqNullSafe(level), col("count")))).alias(
            f"{name}_rows"
        )
        for level, name in LEVEL_NAMES.items()
    )
    return (
        explode_party_names(counts, model, TPA, "name_key")
        .groupBy("tpa", "month_start")
        .agg(F.sum("count").alias("claim_rows"), *level_count_columns)
        .withColumn(
            "critical_share",
            try_divide("critical_rows", col("claim_rows") - col("unchecked_rows")),
        )
    )
