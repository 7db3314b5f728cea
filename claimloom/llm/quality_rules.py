"""Quality filtering with two heuristic rules and outlier detection per language and source.

Implemented entirely in Spark SQL. Texts are read once and never shuffled; the fit uses only their statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimloom.llm.expressions import WORD_PATTERN, bind, sanitize_text
from claimloom.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from claimloom.operators.joins import join_by_size, join_lookup
from claimloom.sources.scratch import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# The length feature saturates at about this many words, so a document is never an outlier just for being long.
LENGTH_CAP = 200

# Spread treated as normal for each feature of `_statistic_vector`, even when most documents show no variation.
RESOLUTIONS = {
    "length": 0.5,
    "word_length": 0.1,
    "symbols": 0.04,
    "capitals": 0.05,
    "non_letters": 0.07,
    "duplicate_lines": 0.2,
    "repeated_words": 0.15,
    "stutters": 0.08,
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    false_positive_rate: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics`, `base_failed`, the Mahalanobis `distance` and `kept` for each row.

    A document fails the base rules if it has fewer than 10 words or over 20% of them are in repeated passages. Each
    remaining document is compared with the passing documents that share its `group_cols`. It is rejected if the tail
    probability of its distance under a normal distribution is below `false_positive_rate`. Groups with fewer than
    `min_group_size` documents are too small to estimate a covariance, so they fall back to coarser groups by dropping
    the last grouping column, up to the whole corpus.

    Null and empty texts have no words and fail the base rules; base rule failures have a null distance. Null is a
    regular grouping value. Duplicate rows and null ids are all counted and returned, and identical documents in a
    group get the same result. Empty input returns no rows. Other columns are ignored.
    """
    estimator = RobustCovariance(tuple(RESOLUTIONS.values()))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    stats_df = docs.select(
        "doc_id", _population_keys(group_cols), inline(array(text_statistics("text")))
    )
    stats_df = stage(stats_df).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    output_cols = [name for name in stats_df.columns if name != "populations"]
    stats_df = stats_df.withColumn("vector", _statistic_vector())

    passed_df = stats_df.where(~col("base_failed"))
    peer_populations = stage(_select_peer_populations(passed_df, min_group_size))
    members = passed_df.select(explode("populations").alias("population"), "vector")
    members = join_by_size(
        members,
        peer_populations.select("population").distinct(),
        ["population"],
        "left_semi",
    )
    estimates = join_by_size(
        peer_populations, estimator.fit(stage(members)), ["population"]
    )

    scored_df = join_lookup(
        stats_df, estimates, {"group": col("populations")[0]}, "left"
    )
    distance = when(~col("base_failed"), sqrt(estimator.squared_distance()))
    max_distance = (
        chi_squared_quantile(1 - false_positive_rate, estimator.dimension) ** 0.5
    )
    scored_df = scored_df.select(*output_cols, distance.alias("distance"))
    return scored_df.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts computed over the full text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines containing a word),
    `n_dup_lines` (those duplicating an earlier line), `n_repeat_words` (words in repeated five-word windows),
    `n_stutters` (words equal to the previous word), `n_capitals` and `n_non_letters` (within words).
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_capitals": F.length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_non_letters": F.length(regexp_replace(text, r"[\p{L}\s\p{M}]+", "")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_statistics(text: Column) -> Column:
        all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return bind(
            all_words,
            lambda words: bind(
                non_blank_lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return bind(sanitize_text(text), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting on 64-bit hashes and comparing neighbours."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda window_hash, start: struct(
                window_hash.alias("hash"), start.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind(bind(sort_array(windows), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return bind(
        transform(
            starts,
            lambda start: xxhash64(*(words[start + i] for i in range(WINDOW_WORDS))),
        ),
        count_from_hashes,
    )


def _statistic_vector() -> Column:
    """Build an approximately normal feature vector using log transforms for sizes and arcsine square root for ratios."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(try_divide(numerator, denominator)))

    features = {
        "length": log(col("n_words") / (col("n_words") + LENGTH_CAP)),
        "word_length": log(try_divide("word_chars", "n_words")),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "non_letters": arcsine_ratio("n_non_letters", "word_chars"),
        "duplicate_lines": arcsine_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
        "stutters": arcsine_ratio("n_stutters", "n_words"),
    }
    return array(*(features[name] for name in RESOLUTIONS))


def _population_keys(group_cols: Sequence[str]) -> Column:
    """Return a row's population key at each rollup level, from its own group up to the whole corpus."""
    key_parts = [struct(isnull(name), name) for name in group_cols]
    level_keys = (
        xxhash64(lit(depth), *key_parts[:depth])
        for depth in reversed(range(len(group_cols) + 1))
    )
    return array(*level_keys).alias("populations")


def _select_peer_populations(passed_df: DataFrame, min_group_size: int) -> DataFrame:
    """Map each `group` to its most specific `population` with at least `min_group_size` rows, or the whole corpus."""
    group_counts = passed_df.groupBy("populations").count()
    levels = group_counts.select(
        "populations", "count", posexplode("populations").alias("level", "population")
    )
    sizes = levels.groupBy("population").agg(F.sum("count").alias("peers"))
    is_eligible = (col("peers") >= min_group_size) | (
        col("level") == size("populations") - 1
    )
    candidates = join_by_size(levels, sizes, ["population"]).where(is_eligible)
    most_specific = min_by("population", "level").alias("population")
    return candidates.groupBy(col("populations")[0].alias("group")).agg(most_specific)
