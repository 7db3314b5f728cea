"""Jobs that build the access control tables."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.keys import SECTION_CODES, normalized_columns
from claimloom.model import load_model
from claimloom.operators.access import build_access_table
from claimloom.sources.published import output_folder


def stacked_party_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the links for all three roles, with party and parent names."""
    party_columns = "party_role", "party_id", "party_name", "parent_id", "parent_name"
    code_columns = normalized_columns(*SECTION_CODES)
    return load_model(spark, data_dir).links.select(
        *party_columns, "umr", *code_columns, "section_key", "name_key", "is_lead"
    )


def principal_sections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the access table with each principal's accessible sections and the columns used by the lead rules."""
    folder = output_folder(spark, output_dir).subfolder("principal_sections")
    return folder.replace(build_access_table(load_model(spark, data_dir)))
