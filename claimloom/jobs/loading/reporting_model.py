"""Write and read the six-table reporting model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimloom.functions.money import null_to_zero
from claimloom.functions.periods import MONTH_PARTITION_COLUMN, month_start
from claimloom.model import MODEL_TABLES, PARTY_SOURCE_SUFFIXES, Model, load_model
from claimloom.operators.joins import union_all
from claimloom.sources.parallelism import FULL_ROW_WEIGHT, bounded_tasks
from claimloom.sources.published import PublishedFolder, output_folder
from claimloom.sources.tables import table_schema
from claimloom.vocabulary import ROLES, STORED_CONTRACT_KEY

# Reports filter these tables by period, so they are partitioned by the period's month.
MONTH_PARTITIONED_TABLES = ("claims", "billing")


def load_reporting_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the ten source tables, store them as the six-table model, and return the loaded row counts for each."""
    folder = output_folder(spark, output_dir).subfolder("model")
    store_model(load_model(spark, data_dir, verify=True), folder)
    return build_load_report(open_model(folder))


def store_model(model: Model, folder: PublishedFolder) -> None:
    """Replace the stored model. All six tables are published atomically, so readers never see a mix of two loads."""
    tables = {name: getattr(model, name) for name in MODEL_TABLES}

    def write_tables(path: str) -> None:
        for name, df in tables.items():
            if name in MONTH_PARTITIONED_TABLES:
                df.withColumn(MONTH_PARTITION_COLUMN, month_start()).write.partitionBy(
                    MONTH_PARTITION_COLUMN
                ).parquet(f"{path}/{name}")
            else:
                df.write.parquet(f"{path}/{name}")

    # Each task sorts its rows by month for the partitioned write.
    with bounded_tasks(model.claims, FULL_ROW_WEIGHT):
        folder.publish(write_tables)


def open_model(folder: PublishedFolder) -> Model:
    """Read the latest model written by `store_model`. Reports run on it as on the sources, with partition pruning."""
    path = folder.current()

    def read_model_table(table: str) -> DataFrame:
        reader = folder.spark.read
        if table in MONTH_PARTITIONED_TABLES:
            reader = reader.schema(
                f"{table_schema(table)}, {MONTH_PARTITION_COLUMN} date"
            )
        return reader.parquet(f"{path}/{table}")

    return Model(read_model_table)


def build_load_report(model: Model) -> DataFrame:
    """Return the model's total, distinct and orphan row counts for each source table."""
    contract_keys = model.contracts.select("umr_rc_cc_sn").distinct()
    party_keys = model.parties.select("party_role", "id")
    # Claims ids are unique, so the id is enough to count distinct rows and the other columns can be pruned.
    claims = model.claims.select("id", STORED_CONTRACT_KEY)
    counts_by_table = {
        "claims": _count_by_foreign_key(claims, [STORED_CONTRACT_KEY], contract_keys),
        "contracts": _count_by_foreign_key(model.contracts),
        "integrity_results": _count_by_foreign_key(
            model.integrity_results, ["data_row_id"], model.claims.select("id")
        ),
        "billing": _count_by_foreign_key(model.billing, ["bdx_key"], contract_keys),
        "parties": _count_by_foreign_key(
            model.parties, ["party_role", "parent_id"], party_keys, optional=True
        ),
        "party_contracts": _count_by_foreign_key(
            model.party_contracts, ["party_role", "party_id"], party_keys
        ),
    }
    return union_all(
        _sum_counts_by_source(table, counts)
        for table, counts in counts_by_table.items()
    )


def _count_by_foreign_key(
    df: DataFrame,
    foreign_key: Sequence[str] = (),
    referenced_keys: DataFrame | None = None,
    optional: bool = False,
) -> DataFrame:
    """Count total and distinct rows per `foreign_key`, flagging keys missing from `referenced_keys` as `is_orphan`."""
    row_frequencies = df.groupBy(*df.columns).count()
    counts = row_frequencies.groupBy(*foreign_key).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    if referenced_keys is None:
        return counts.withColumn("is_orphan", lit(False))
    # Force a sort-merge join: Spark underestimates one column of a wide table and would broadcast every claims id.
    lookup = (
        referenced_keys.toDF(*foreign_key).withColumn("found", lit(True)).hint("merge")
    )
    requires_match = isnotnull(foreign_key[-1]) if optional else lit(True)
    return counts.join(lookup, list(foreign_key), "left").withColumn(
        "is_orphan", requires_match & isnull("found")
    )


def _sum_counts_by_source(table: str, counts: DataFrame) -> DataFrame:
    """Sum a model table's counts per source table. An empty source still gets a summary row."""
    suffix = PARTY_SOURCE_SUFFIXES.get(table)
    role_filters = {
        f"{role.lower()}_{suffix}": col("party_role") == role for role in ROLES
    }

    def build_summary(source: str, source_filter: Column) -> Column:
        def sum_if(column: str, condition: Column) -> Column:
            return null_to_zero(F.sum(when(condition, col(column))))

        return struct(
            lit(source).alias("source_table"),
            lit(table).alias("model_table"),
            sum_if("row_count", source_filter).alias("row_count"),
            sum_if("distinct_rows", source_filter).alias("distinct_rows"),
            sum_if("row_count", source_filter & col("is_orphan")).alias("orphan_rows"),
        )

    source_filters = role_filters if suffix else {table: lit(True)}
    return counts.agg(
        array(*map(build_summary, source_filters, source_filters.values())).alias(
            "lines"
        )
    ).select(inline("lines"))
