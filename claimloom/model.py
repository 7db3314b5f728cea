"""The reporting model: six tables built from ten source tables."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from claimloom.operators.joins import join_by_size, union_all
from claimloom.sources.tables import read_table, read_verified_table
from claimloom.vocabulary import ROLES, STORED_SECTION_KEY

TableReader = Callable[[str], DataFrame]

MODEL_TABLES = (
    "claims",
    "contracts",
    "integrity_results",
    "billing",
    "parties",
    "party_contracts",
)

# Each of these model tables is the union of three source tables named `<role>_<suffix>`.
PARTY_SOURCE_SUFFIXES = {"parties": "parties", "party_contracts": "links"}


class Model:
    """The six tables that reports read, plus two derived views. Each is loaded lazily.

    A model outlives any single report, so its views never depend on staged data.
    """

    def __init__(self, reader: TableReader):
        self.table = reader

    @cached_property
    def claims(self) -> DataFrame:
        """One row per claim and reporting period."""
        return self.table("claims")

    @cached_property
    def contracts(self) -> DataFrame:
        """One row per contract key, with its status flags. Despite its name, `umr_rc_cc_sn` holds all six key parts."""
        return self.table("contracts")

    @cached_property
    def integrity_results(self) -> DataFrame:
        """Data quality check results, zero or more per claims row."""
        return self.table("integrity_results")

    @cached_property
    def billing(self) -> DataFrame:
        """One row per amount billed against a contract key and period."""
        return self.table("billing")

    @cached_property
    def parties(self) -> DataFrame:
        """One row per party name, either a group (no parent) or an alias. Ids are unique only within a role."""
        return self.table("parties")

    @cached_property
    def party_contracts(self) -> DataFrame:
        """One row per link between a party and a section."""
        return self.table("party_contracts")

    @cached_property
    def directory(self) -> DataFrame:
        """`parties` enriched with `parent_name` and `parent_is_group`, both null if there is no matching parent."""
        parents = self.parties.select(
            "party_role",
            "id",
            col("party_name").alias("parent_name"),
            isnull("parent_id").alias("parent_is_group"),
        )
        enriched = join_by_size(
            self.parties,
            parents,
            {"party_role": "party_role", "id": "parent_id"},
            "left",
        )
        return enriched.withColumnRenamed("id", "party_id")

    @cached_property
    def links(self) -> DataFrame:
        """`party_contracts` left-joined to `directory`. `party_exists` is true if matched and null otherwise."""
        entries = self.directory.withColumn("party_exists", lit(True))
        return join_by_size(
            self.party_contracts, entries, ["party_role", "party_id"], "left"
        )

    def with_claims(self, claims: DataFrame) -> "Model":
        """Return a copy of this model with the claims table replaced."""
        return Model(
            lambda table: claims if table == "claims" else getattr(self, table)
        )


def union_party_tables(read_source: TableReader, suffix: str) -> DataFrame:
    """Union the party tables or link tables of the three roles, adding a `party_role` column."""

    def read_with_common_schema(role: str) -> DataFrame:
        prefix = role.lower()
        column_mapping = {
            prefix: "party_name",
            f"rls_{prefix}_id": "party_id",
            f"{prefix}_{STORED_SECTION_KEY}": "name_key",
            STORED_SECTION_KEY: "section_key",
        }
        return (
            read_source(f"{prefix}_{suffix}")
            .withColumnsRenamed(column_mapping)
            .withColumn("party_role", lit(role))
        )

    return union_all(map(read_with_common_schema, ROLES), allow_missing_columns=True)


def model_from_sources(read_source: TableReader) -> Model:
    """Build the model from any source table reader, such as `spark.table` for a catalog or a JDBC reader."""

    def read_model_table(table: str) -> DataFrame:
        suffix = PARTY_SOURCE_SUFFIXES.get(table)
        return union_party_tables(read_source, suffix) if suffix else read_source(table)

    return Model(read_model_table)


def load_model(spark: SparkSession, data_dir: str, verify: bool = False) -> Model:
    """Load the model from Parquet sources in `data_dir`. With `verify`, validate each against its declared schema."""
    return model_from_sources(
        partial(read_verified_table if verify else read_table, spark, data_dir)
    )
