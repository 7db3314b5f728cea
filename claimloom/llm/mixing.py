"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each source's documents are assigned consecutive intervals whose lengths equal their expected number of copies. The
intervals are shifted by a single random offset, and a document is emitted once for each integer in its interval.

Documents are sorted by size so that rounding errors cancel out among similarly sized documents. The sampled word count
of a source then differs from its target by less than the size of its longest document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimloom.llm.expressions import word_count
from claimloom.llm.frames import ROW_COLUMN, unpack_columns, pack_columns
from claimloom.operators.joins import join_by_size
from claimloom.operators.ranking import number_in_groups
from claimloom.sources.scratch import stage

# Use exact decimals for interval bounds so that rounding errors cannot add or drop a copy.
FRACTION_TYPE = "decimal(18,12)"
NUM_OFFSETS = 10**9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    most_copies: int = 3,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and the number of `copies` to sample.

    `docs` needs `doc_id`, `source` and either `text`, used for word counts, or the column named by `size`. `weights`
    needs `source` and `weight`. The budget, `fraction` of the total word count, is allocated to sources by weight. Each
    target is capped at `most_copies` times the source size, and the excess is redistributed to the others by weight.

    Null is treated as a separate source. Null or empty text has size 0. Sources with no words or no positive weight get
    no copies, and multiple weights for a source are summed. Size ties are broken by a hash of `doc_id` and `seed`, so
    results are deterministic. Duplicate rows and rows with null IDs are treated as ordinary documents. Empty input
    returns no rows. Other columns pass through unless an output column has the same name.
    """
    row = col(ROW_COLUMN)
    doc_size = (
        coalesce(row[size], lit(0)).cast("long") if size else word_count(row["text"])
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(row["source"].alias("name"))
    tiebreaker = xxhash64(lit(seed), row["doc_id"])
    sized_docs = pack_columns(docs).withColumns(
        {"source": source, "size": doc_size, "draw": tiebreaker}
    )
    ranked_docs = number_in_groups(sized_docs, ["source"], ["size", "draw"], "place")
    plan = join_by_size(
        ranked_docs,
        _compute_source_targets(ranked_docs, weights, fraction, most_copies),
        ["source"],
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        FRACTION_TYPE
    )
    offset = (pmod(xxhash64(lit(seed), "source"), NUM_OFFSETS) / NUM_OFFSETS).cast(
        FRACTION_TYPE
    )

    def count_cumulative_copies(num_docs: Column) -> Column:
        # All documents in a source have the same expected copy count, so the prefix sum reduces to a product.
        return floor(num_docs.cast("decimal(18,0)") * expected_copies + offset).cast(
            "long"
        )

    copies = count_cumulative_copies(col("place")) - count_cumulative_copies(
        col("place") - 1
    )
    return unpack_columns(
        plan.withColumn("copies", copies.cast("int")),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document as many times as `plan_mix` specifies, with all columns unchanged."""
    row = col(ROW_COLUMN)
    sized_docs = pack_columns(docs).withColumns(
        {
            "doc_id": row["doc_id"],
            "source": row["source"],
            "size": word_count(row["text"]),
        }
    )
    plan = plan_mix(sized_docs, weights, fraction, most_copies, "size", seed)
    return unpack_columns(
        plan.select(ROW_COLUMN, explode(array_repeat(lit(0), "copies")))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = number_in_groups(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight = lit(list(cycle))[((col("place") - 1) % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    sized_docs: DataFrame, weights: DataFrame, fraction: float, most_copies: int
) -> DataFrame:
    """Compute capped per-source targets by raising the words per unit of weight until the budget is fully allocated."""
    source = struct(col("source").alias("name")).alias("source")
    weights = (
        weights.where(col("weight") > 0)
        .groupBy(source)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(sources.join(weights, "source", "left").fillna(0.0, "weight"))
    weight = col("weight")
    cap = col("source_size") * most_copies

    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "source", "source_size", least(weight * rate, cap).alias("target")
            )
        rate = next_rate
