"""Batch multiple report requests into one query plan so they share a single scan of the large tables."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from claimloom.functions.constants import constant_array, constant_table
from claimloom.functions.logic import any_of
from claimloom.operators.joins import join_lookup

REQUEST_ID = "request_id"

Setting = TypeVar("Setting", bound=Hashable)
Other = TypeVar("Other", bound=Hashable)


@dataclass(frozen=True)
class Batch(Generic[Setting]):
    """A mapping from request ID to a setting or a whole request. Rows are tagged with a `request_id` column.

    Low-cardinality settings, such as mode or status, become one conditional branch per value. High-cardinality ones,
    such as names, UMRs and dates, are joined as small lookup tables so the plan doesn't grow with the request count.
    For a single-request batch, the methods reduce to plain filters, which preserves predicate pushdown.
    """

    by_id: Mapping[int, Setting]
    # False once `where` has filtered out requests, meaning rows may belong to requests outside this batch.
    complete: bool = True

    @classmethod
    def of(cls, *settings: Setting) -> "Batch[Setting]":
        """Create a batch with sequential request IDs starting at 0."""
        return cls(dict(enumerate(settings)))

    def __len__(self) -> int:
        return len(self.by_id)

    @property
    def settings(self) -> list[Setting]:
        """The distinct settings in the batch."""
        return list(dict.fromkeys(self.by_id.values()))

    def map(self, func: Callable[[Setting], Other]) -> "Batch[Other]":
        """Apply `func` to each setting, preserving request IDs."""
        return Batch(
            {request_id: func(setting) for request_id, setting in self.by_id.items()},
            self.complete,
        )

    def where(self, predicate: Callable[[Setting], object]) -> "Batch[Setting]":
        """Return the requests whose setting satisfies `predicate`."""
        filtered = {
            request_id: setting
            for request_id, setting in self.by_id.items()
            if predicate(setting)
        }
        return Batch(filtered, self.complete and len(filtered) == len(self))

    def sharing(self, setting: Setting) -> "Batch[Setting]":
        """Return the requests with the given setting."""
        return self.where(lambda other: other == setting)

    def owns_row(self) -> Column:
        """Build a predicate matching rows that belong to a request in this batch."""
        if self.complete or not self:
            return lit(bool(self))
        # Called hundreds of times per plan. A SQL string needs one JVM call rather than several per ID.
        return expr(
            f"{REQUEST_ID} IN ({', '.join(f'{request_id:d}L' for request_id in self.by_id)})"
        )

    def choose(self, build_expr: Callable[[Setting], Column]) -> Column:
        """Select the expression built from each row's request setting, or null for rows outside this batch."""
        if self.complete and len(self.settings) == 1:
            return build_expr(self.settings[0])
        branches = [
            when(self.sharing(setting).owns_row(), build_expr(setting))
            for setting in self.settings
        ]
        return coalesce(*branches)

    def as_column(self, data_type: str) -> Column:
        """Return each row's request setting as a column. Settings must be numbers or dates."""
        if self.complete and len(self.settings) == 1:
            return lit(self.settings[0]).cast(data_type)
        settings_map = map_from_arrays(
            constant_array(self.by_id, "long"),
            constant_array(self.by_id.values(), data_type),
        )
        return try_element_at(settings_map, col(REQUEST_ID))

    def as_table(
        self,
        spark: SparkSession,
        get_entries: Callable[[Setting], Iterable[tuple]],
        **column_types: str,
    ) -> DataFrame:
        """Build a DataFrame with one row per request and setting entry. Its size is bounded by the request arguments."""
        rows = (
            (request_id, *entry)
            for request_id, setting in self.by_id.items()
            for entry in get_entries(setting)
        )
        return constant_table(spark, rows, **{REQUEST_ID: "long"}, **column_types)

    def fan_out(
        self, df: DataFrame, build_predicate: Callable[[Setting], Column] | None = None
    ) -> DataFrame:
        """Replicate each row for every request whose predicate it matches, or for all requests by default."""
        if build_predicate is None:
            return self.map(lambda _: True).fan_out(df, lit)
        predicates = {setting: build_predicate(setting) for setting in self.settings}
        filtered_df = df.where(any_of(predicates.values()))
        if len(self) == 1:
            (request_id,) = self.by_id
            return filtered_df.withColumn(REQUEST_ID, lit(request_id).cast("long"))
        request_id_arrays = (
            when(
                predicate, constant_array(self.sharing(setting).by_id, "long")
            ).otherwise(array())
            for setting, predicate in predicates.items()
        )
        return filtered_df.withColumn(REQUEST_ID, explode(concat(*request_id_arrays)))

    def fan_out_listed(
        self, df: DataFrame, key: Column, get_allowlist: Callable[[Setting], set[str]]
    ) -> DataFrame:
        """Replicate each row for every request whose allowlist contains the row's key."""
        if len(self) == 1:
            return self.fan_out(
                df, lambda setting: key.isin(sorted(get_allowlist(setting)))
            )
        return df.join(
            broadcast(self._listing(df.sparkSession, get_allowlist)),
            key == col("_listed"),
        ).drop("_listed")

    def restrict_to_listed(
        self, df: DataFrame, key: Column, get_allowlist: Callable[[Setting], set[str]]
    ) -> DataFrame:
        """Keep rows whose key is in their request's allowlist. Rows outside this batch pass through."""
        if not self:
            return df
        if len(self) == 1:
            return df.where(
                key.isin(sorted(get_allowlist(*self.settings))) | ~self.owns_row()
            )
        return self.restrict(
            df, self._listing(df.sparkSession, get_allowlist), {"_listed": key}
        )

    def restrict(
        self, df: DataFrame, allowed_df: DataFrame, join_keys: dict[str, Column | str]
    ) -> DataFrame:
        """Keep rows that match `allowed_df` on request ID and join keys. Rows outside this batch pass through.

        `join_keys` maps columns of `allowed_df` to the corresponding columns or expressions in `df`.
        """
        if self.complete and len(self) == 1:
            on = {REQUEST_ID: REQUEST_ID, **join_keys}
            return join_lookup(df, allowed_df.select(*on).distinct(), on, "left_semi")
        # Use one lookup row for all requests, so replicated rows stay co-located in a shuffle and compress well.
        request_ids_by_key = allowed_df.groupBy(*join_keys).agg(
            collect_set(REQUEST_ID).alias("_takers")
        )
        joined_df = join_lookup(df, request_ids_by_key, join_keys, "left", len(self))
        return joined_df.where(
            array_contains("_takers", col(REQUEST_ID)) | ~self.owns_row()
        ).drop("_takers")

    def _listing(
        self, spark: SparkSession, get_allowlist: Callable[[Setting], set[str]]
    ) -> DataFrame:
        return self.as_table(
            spark, lambda setting: zip(sorted(get_allowlist(setting))), _listed="string"
        )
