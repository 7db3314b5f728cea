"""Assign claims to named and numbered export files.

Keys and names are composed from shared expressions that each mode enables or disables, rather than built per mode.
This keeps the query plan and generated code small for batches with many modes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from claimloom.functions.keys import (
    CONTRACT_CODES,
    MISSING_CODE,
    broker,
    normalize_code,
)
from claimloom.model import Model
from claimloom.modes import ExportMode
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.joins import join_skewed
from claimloom.operators.parties import with_party_names
from claimloom.operators.ranking import number_rows
from claimloom.vocabulary import BROKER, PERIOD, ROLES

FILE_LABELS = ("period_folder", "group_folder", "file_name")

PERIOD_FOLDER_PREFIX = "RptDate-"
# Sentinel party name for which no group folder is created.
NO_FOLDER = "None"


def get_label_roles(modes: Batch[ExportMode]) -> dict[str, Batch[ExportMode]]:
    """Map each role used in file labels to the requests whose mode uses it."""
    return {
        role: role_requests
        for role in ROLES
        if (role_requests := modes.where(lambda mode: role in mode.roles))
    }


def with_label_names(
    df: DataFrame, model: Model, modes: Batch[ExportMode]
) -> DataFrame:
    """Add a party name array for each role the modes use. Other roles are skipped, as they would only duplicate rows."""
    for role in get_label_roles(modes):
        df = with_party_names(df, model, role)
    return df


def with_export_key(df: DataFrame, modes: Batch[ExportMode]) -> DataFrame:
    """Explode the party names used by each row's mode and add `export_key`. Call after `with_label_names`.

    The key concatenates the mode's subject and normalized codes with '_'. It is null if the subject is null.
    """
    for role, role_requests in get_label_roles(modes).items():
        df = df.withColumn(
            role.lower(),
            explode_outer(when(role_requests.owns_row(), col(role.lower()))),
        )

    key_specs = modes.map(lambda mode: mode.key)
    separator = _text_for_requests(key_specs.where(lambda spec: spec.subject), lit("_"))
    code_parts = (
        _text_for_requests(code_requests, concat(separator, normalize_code(code)))
        for code in CONTRACT_CODES
        if (code_requests := key_specs.where(lambda spec: code in spec.codes))
    )
    return df.withColumn(
        "export_key",
        concat(
            key_specs.map(lambda spec: spec.subject).choose(_subject_column),
            *code_parts,
        ),
    )


def with_export_paths(df: DataFrame, modes: Batch[ExportMode]) -> DataFrame:
    """Add the `FILE_LABELS` columns. Call after `with_export_key`.

    Period folders look like 'RptDate-2024-02-29' and file names like 'North-B0001X-PD-(RptDate-2024-02-29)'. The file
    name is null if it requires a coverholder prefix and the coverholder is null. In the one-file-per-period mode, the
    file has the same name as its period folder.
    """
    party = modes.map(lambda mode: mode.folder).choose(_subject_column)
    name_parts = [file_stem("export_key"), lit("-("), "period_folder", lit(")")]
    if prefixed_requests := modes.where(lambda mode: mode.has_coverholder_prefix):
        name_parts.insert(
            0, _text_for_requests(prefixed_requests, concat("coverholder", lit("-")))
        )
    one_file_per_period = modes.sharing(ExportMode()).owns_row()
    labels = {
        "group_folder": when(party != NO_FOLDER, party).otherwise(""),
        "file_name": when(one_file_per_period, col("period_folder")).otherwise(
            concat(*name_parts)
        ),
    }
    period_folder = concat(lit(PERIOD_FOLDER_PREFIX), col(PERIOD).cast("string"))
    return df.withColumn("period_folder", period_folder).withColumns(labels)


def file_stem(export_key: Column | str) -> Column:
    """Format an export key for use in a file name. Distinct keys, such as 'A_B' and 'A-B', can map to the same file."""
    return replace(coalesce(export_key, lit(MISSING_CODE)), lit("_"), lit("-"))


def number_file_names(
    file_names: DataFrame, requests: Batch, order_by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add `file_number`, sorting by `order_by` in binary order, nulls first. Expects one row per request and `file_name`."""
    return number_rows(file_names, requests, order_by, "file_number").rows


def with_file_numbers(df: DataFrame, requests: Batch) -> DataFrame:
    """Add `file_number` to every row, sorting only the distinct file names. A name has the same number in all folders."""
    # Wrap the name in an array for a null-safe join, since arrays containing null compare equal.
    null_safe_name = array("file_name")
    file_numbers = number_file_names(
        df.select(REQUEST_ID, "file_name").distinct(), requests
    ).withColumn("file_name", null_safe_name)
    return join_skewed(
        df, file_numbers, {REQUEST_ID: REQUEST_ID, "file_name": null_safe_name}
    )


def file_key() -> Column:
    """Build a file key from exported columns. The file with a null name can be very large, so it is split by contract."""
    return array("file_name", when(isnull("file_name"), col("bdx_key")))


def number_file_keys(df: DataFrame, requests: Batch) -> DataFrame:
    """Assign file numbers, as in `with_file_numbers`, to each request's distinct (`file`, `export_key`) pairs.

    `file` is the `file_key`. File names are derived from export keys, so each name has only a few keys. These are carried
    through the sort to avoid joining them back. The latest period of each `file` is computed in the same single pass.
    """
    has_file_name = isnotnull("file_name")
    is_part = col("is_part")
    # A null name can have unbounded keys, so split them into parts by contract. Parts sort last to avoid shifting file numbers.
    exploded_df = df.withColumn(
        "is_part",
        explode(when(has_file_name, lit([False])).otherwise(lit([False, True]))),
    )
    file_names = exploded_df.groupBy(
        REQUEST_ID,
        "is_part",
        "file_name",
        when(is_part, col("bdx_key")).alias("bdx_key"),
    ).agg(
        collect_set(when(has_file_name | is_part, struct("export_key"))).alias("keys"),
        F.max(PERIOD).alias(PERIOD),
    )
    numbered_df = number_file_names(
        file_names, requests, ["is_part", "file_name", "bdx_key"]
    )
    file_number = when(is_part, 1).otherwise(col("file_number")).alias("file_number")
    return numbered_df.select(
        REQUEST_ID, file_key().alias("file"), inline("keys"), file_number, PERIOD
    )


def _subject_column(subject: str) -> Column:
    """Return the expression for a subject (UMR, broker, party role or column name), or '' if there is no subject."""
    if not subject:
        return lit("")
    return broker() if subject == BROKER else col(subject.lower()).cast("string")


def _text_for_requests(requests: Batch, text: Column) -> Column:
    return when(requests.owns_row(), text).otherwise("")
