"""Maximum inner product search by collision counting (query-aware LSH: Huang et al., PVLDB 2015).

Vectors are sorted along each of many random projections. A vector collides with a query in a projection if it falls
within a window centered on the query's projected value. Nearby vectors collide in most projections, so only those that
reach a collision threshold are scored exactly. Widening the windows increases the search radius without rebuilding the
index, a technique known as virtual rehashing.

Vectors and queries are hash-partitioned into blocks of bounded size. Each task indexes one vector block and searches it
for one query block, so nothing is broadcast and large groups of identical vectors do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from claimloom.operators.ranking import top_per_group

NUM_PAGES = 256
MIN_RADIUS = 0.05
# Vectors are mapped onto the unit sphere, where this is the maximum possible distance.
MAX_RADIUS = 2.0


@dataclass(frozen=True)
class SearchSettings:
    """Indexing and search parameters.

    The window half-width is `window` times the radius, which grows by at most a factor of `growth` per iteration. The
    collision threshold is chosen so that a true neighbour is missed with probability at most `miss_rate`. The initial
    radius is estimated from `pilot_vectors` vectors per block; this sample affects search cost but not the guarantee.
    """

    projections: int = 160
    window: float = 1.5
    growth: float = 1.25
    miss_rate: float = 0.03
    pilot_vectors: int = 16
    vectors_per_block: int = 16_384
    queries_per_block: int = 8_192
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """The highest threshold that satisfies `miss_rate`, given the binomial collision count of a vector at the radius."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        trials = self.projections
        miss_prob = 0.0
        for count in range(trials):
            miss_prob += (
                math.comb(trials, count)
                * collision_prob**count
                * (1 - collision_prob) ** (trials - count)
            )
            if miss_prob > self.miss_rate:
                return count
        return trials


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours per query: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both DataFrames need `vec_id` and `embedding`. A query never matches its own ID, and ties are broken by ascending
    ID. If there are fewer than `k` candidates, all are returned.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros or contains a null or non-finite
    value. Only vectors of the same dimension are compared. Results are deduplicated by ID, keeping the highest score.
    Empty input returns no rows. Other columns are ignored.
    """
    vector_blocks = max(1, math.ceil(vectors.count() / settings.vectors_per_block))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(
        math.ceil(queries.count() / settings.queries_per_block),
        math.ceil(parallelism / vector_blocks),
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id", "vector"), num_blocks).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block(df: DataFrame, vector_block: Column, query_block: Column):
        keys = {
            "length": size("vector"),
            "vector_block": vector_block,
            "query_block": query_block,
        }
        return (
            _filter_valid_vectors(df)
            .withColumns(keys)
            .repartition(2 * vector_blocks * query_blocks, *keys)
            .groupBy(*keys)
        )

    def search(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_block(vector_table, query_table, k, settings)

    groups = group_by_block(
        vectors, hash_to_block(vector_blocks), replicate_to_blocks(query_blocks)
    )
    groups = groups.cogroup(
        group_by_block(
            queries, replicate_to_blocks(vector_blocks), hash_to_block(query_blocks)
        )
    )
    matches = groups.applyInArrow(search, "query_id long, vec_id long, score double")
    matches = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    nearest = top_per_group(matches, ["query_id"], [desc("score"), asc("vec_id")], k)
    return nearest.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return df.where(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    ).distinct()


def _search_block(
    vector_table: pa.Table, query_table: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    columns = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if vector_table.num_rows and query_table.num_rows:
        index = CollisionIndex(*_to_numpy_arrays(vector_table), settings)
        for query_id, query in zip(*_to_numpy_arrays(query_table)):
            ids, scores = index.search(query, k, query_id)
            for chunks, values in zip(
                columns.values(), (np.full(len(ids), query_id), ids, scores)
            ):
                chunks.append(values)
    return pa.table({name: np.concatenate(chunks) for name, chunks in columns.items()})


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


class CollisionIndex:
    """An index of sorted random projections for one block of vectors.

    Vectors are divided by the maximum norm and mapped onto the unit sphere by adding a coordinate that is zero for
    queries. A larger inner product then corresponds to a smaller distance (Neyshabur and Srebro, ICML 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self.threshold = settings.collision_threshold
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = norms.max()
        augmented = np.column_stack(
            [vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )

        self.directions = np.random.default_rng(settings.seed).standard_normal(
            (settings.projections, augmented.shape[1])
        )
        projected = self.directions @ augmented.T
        order = np.argsort(projected, axis=1)
        # Sorted projections are read in whole pages, so each window maps to a range of page numbers.
        page_size = math.ceil(len(ids) / NUM_PAGES)
        self.pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self.pages,
            order,
            (np.arange(len(ids)) // page_size).astype(np.uint8),
            axis=1,
        )
        self.page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._scratch = np.empty_like(self.pages)
        self._repeated_ids = len(ids) - len(np.unique(ids))
        self._first_radii: dict[int, float] = {}

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top IDs and their scores, expanding the radius until it contains `k` exactly scored vectors."""
        norm = math.hypot(*query)
        centers = self.project(query)
        unscored = self.ids != query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        radius = self._first_radius(k)
        while True:
            candidates = np.flatnonzero(
                unscored & (radius >= MAX_RADIUS or self.frequent(centers, radius))
            )
            unscored[candidates] = False
            # Unlike matmul, einsum gives identical vectors exactly the same score regardless of row position.
            exact_scores = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), query
            )
            ids, scores = self._best(
                np.append(ids, self.ids[candidates]), np.append(scores, exact_scores), k
            )
            required_radius = (
                self._distance(scores[-1] / norm) if len(ids) == k else MAX_RADIUS
            )
            if required_radius <= radius:
                return ids, scores
            radius = min(required_radius, radius * self.settings.growth)

    def project(self, query: np.ndarray) -> np.ndarray:
        """Project the normalized query to get its window center in each projection."""
        return self.directions[:, :-1] @ (query / math.hypot(*query))

    def frequent(self, centers: np.ndarray, radius: float) -> np.ndarray:
        """Return a boolean mask of the vectors that meet the collision threshold at this radius."""
        half_width = self.settings.window * radius
        first_page = (self.page_starts < (centers - half_width)[:, None]).sum(
            axis=1, dtype=np.uint8, keepdims=True
        )
        last_page = (self.page_starts <= (centers + half_width)[:, None]).sum(
            axis=1, dtype=np.uint8, keepdims=True
        )
        # Unsigned subtraction wraps around for pages before the window, so one comparison checks both bounds.
        collisions = np.subtract(self.pages, first_page, out=self._scratch)
        np.less_equal(collisions, last_page - first_page, out=collisions.view(bool))
        return (
            collisions.sum(axis=0, dtype=np.min_scalar_type(len(centers)))
            >= self.threshold
        )

    def _first_radius(self, k: int) -> float:
        """Estimate an initial radius within which most of the sampled vectors have `k` neighbours."""
        if k not in self._first_radii:
            sample = self.vectors[: self.settings.pilot_vectors]
            scores = np.sort(
                sample
                / np.hypot.reduce(sample, axis=1, initial=0, keepdims=True)
                @ self.vectors.T
            )
            kth_scores = scores[:, max(0, len(self.ids) - k - 1)]
            self._first_radii[k] = max(
                MIN_RADIUS, self._distance(np.quantile(kth_scores, 0.2))
            )
        return self._first_radii[k]

    def _distance(self, unit_query_score: float) -> float:
        return min(
            MAX_RADIUS, math.sqrt(max(0.0, 2 - 2 * unit_query_score / self.longest))
        )

    def _best(
        self, ids: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` distinct IDs and their scores, breaking ties by ascending ID."""
        if len(ids) > (limit := k + self._repeated_ids):
            meets_cutoff = scores >= np.partition(scores, -limit)[-limit]
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((ids, -scores))
        top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_indices], scores[top_indices]
