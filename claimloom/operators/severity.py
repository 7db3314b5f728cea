"""Derive severity levels for claims rows and groups from their integrity check results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, struct, when

from claimloom.arguments import SeverityFilter
from claimloom.functions.keys import normalize_code
from claimloom.functions.severity import severity_level
from claimloom.model import Model
from claimloom.operators.batch import REQUEST_ID, Batch


def get_row_severity_levels(results: DataFrame) -> DataFrame:
    """Return the highest `level` for each checked claims row `id`. IDs are unique, so joins do not fan out."""
    results_with_id = results.where(isnotnull("data_row_id"))
    return results_with_id.groupBy(col("data_row_id").alias("id")).agg(
        F.max(severity_level()).alias("level")
    )


def get_worst_integrity_flags(
    claims: DataFrame, results: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the worst result's flags per checked group, ranked by critical, then non-critical, with nulls lowest."""
    flag_cols = ("critical_error_flag", "non_critical_flag")
    flags_df = results.select(col("data_row_id").alias("id"), *flag_cols).distinct()
    return (
        claims.join(flags_df, "id")
        .groupBy(*group_by)
        .agg(F.max(struct(*flag_cols)).alias("worst"))
        .select(*group_by, "worst.*")
    )


def raw_group_key(columns: Sequence[Column | str]) -> Column:
    """Build the grouping key used to compute severity. Null, blank and '0' are distinct values."""
    return array(
        *(
            (col(column) if isinstance(column, str) else column).cast("string")
            for column in columns
        )
    )


def normalized_group_key(columns: Sequence[Column | str]) -> Column:
    """Build the join key that matches rows to severity groups. Null, blank and '0' are treated as equal."""
    return array(*map(normalize_code, columns))


def filter_severity(
    df: DataFrame, evaluated_df: DataFrame, model: Model, rules: Batch[SeverityFilter]
) -> DataFrame:
    """Keep rows, including unchecked ones, that match a group whose severity level their request allows.

    Group levels are computed from `evaluated_df` only. Groups with no integrity results are always excluded.
    """
    col_names = dict.fromkeys(name for rule in rules.settings for name in rule.group_by)
    grouping_conditions = {
        name: rules.where(lambda rule: name in rule.group_by).owns_row()
        for name in col_names
    }
    # Null out the columns a request doesn't group by, so all requests can share one list of grouping columns.
    group_cols = [
        when(is_grouping, col(name))
        for name, is_grouping in grouping_conditions.items()
    ]
    group_key = when(rules.owns_row(), normalized_group_key(group_cols))
    levels_df = (
        evaluated_df.where(rules.owns_row())
        .join(get_row_severity_levels(model.integrity_results), "id")
        .groupBy(
            REQUEST_ID,
            *(column.alias(name) for name, column in zip(col_names, group_cols))
        )
        .agg(F.max("level").alias("level"))
        .withColumn("severity_group", group_key)
    )
    allowed_df = levels_df.where(
        rules.map(lambda rule: rule.kept_levels).choose(
            lambda levels: col("level").isin(*levels)
        )
    )
    # Requests without a severity filter have a null group key. Fall back to the row ID to avoid partition skew.
    join_key = coalesce(group_key, raw_group_key(["id"]))
    return rules.restrict(df, allowed_df, {"severity_group": join_key})
