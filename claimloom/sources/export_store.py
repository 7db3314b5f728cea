"""Store completed exports, with one catalog table per export ID."""

import re
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame

from claimloom.sources.published import PublishedFolder

MAX_ID_LENGTH = 50
# Matching IDs are used verbatim in table names. Names for other IDs contain a double underscore, so they can't collide.
SAFE_ID_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
SCHEMA_NAME_PATTERN = re.compile(r"\w+", re.ASCII)
TABLE_DESCRIPTION = "A stored claims export"


def table_name(export_id: str) -> str:
    """Return a table name that is safe in paths and SQL, and unique per ID even in a case-insensitive catalog."""
    if not isinstance(export_id, str) or not 0 < len(export_id) <= MAX_ID_LENGTH:
        raise ValueError(
            f"An export id is a text of 1 to {MAX_ID_LENGTH} characters, not {export_id!r}"
        )
    if SAFE_ID_PATTERN.fullmatch(export_id):
        return f"export_{export_id}"
    slug = re.sub(r"[^a-z0-9]", "_", export_id.lower())
    return f"export_{slug}__{sha256(export_id.encode()).hexdigest()[:32]}"


class StoredExport:
    """The `<schema>.export_<id>` table: a view over the latest files in the matching subfolder of `base_folder`."""

    def __init__(
        self, base_folder: PublishedFolder, export_id: str, schema: str = "export"
    ):
        if not SCHEMA_NAME_PATTERN.fullmatch(schema):
            raise ValueError(
                f"A schema name holds only letters, digits and '_', not {schema!r}"
            )
        name = table_name(export_id)
        self.spark = base_folder.spark
        self.schema = schema.lower()
        self.table = f"{self.schema}.{name}"
        self.folder = base_folder.subfolder(name)
        self._schema_location = f"{base_folder.root}/_schema"

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        before_switch: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored data.

        The table keeps its old rows until the new ones are written and the `before_switch` callback has processed them.
        """
        catalog = self.spark.catalog
        reader = self.spark.read.schema(rows.schema)
        if (
            catalog.tableExists(self.table)
            and catalog.getTable(self.table).description != TABLE_DESCRIPTION
        ):
            raise ValueError(
                f"{self.table} isn't a stored export, and replacing it could destroy its data"
            )

        def write(path: str) -> None:
            rows.write.parquet(path)
            if before_switch:
                before_switch(reader.parquet(path))

        path = self.folder.publish(write, run_id)
        return self._register(path, reader.parquet(path))

    def resume(self, run_id: str) -> DataFrame | None:
        """Return the rows already published by `run_id`, or None if that run has not published."""
        path = self.folder.latest(run_id)
        if path is None:
            return None
        rows = self.spark.read.parquet(path)
        # The run may have stopped after writing the files but before updating the catalog.
        return self._register(path, rows) if path == self.folder.current() else rows

    def _register(self, path: str, rows: DataFrame) -> DataFrame:
        """Point the view at `path` in a single catalog operation, even if the columns have changed."""
        spark = self.spark
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION :path",
            {"path": self._schema_location},
        )
        exists = spark.catalog.tableExists(self.table)
        view_ddl = (
            f"ALTER VIEW {self.table}"
            if exists
            else f"CREATE VIEW {self.table} COMMENT '{TABLE_DESCRIPTION}'"
        )
        spark.sql(f"{view_ddl} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")
        return rows
