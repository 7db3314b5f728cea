"""Minimum covariance determinant (MCD) estimation for any number of populations at once, in pure Spark SQL.

A population's estimate is the mean and covariance of the subset of its points whose covariance has the smallest
determinant. It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (Technometrics, 1999)
from deterministic initial estimates, then reweighted. As in the regularised variant (Boudt et al., 2020), a fixed
diagonal is added so that the matrix stays invertible when a coordinate is constant for most points.

A C-step selects the points nearest to the current estimate without sorting them. Points are aggregated into narrow
distance bins (shells) before the shuffle, and bins are accumulated by increasing distance, the last one fractionally.
Every step therefore uses all points, and a large population costs no more per task than a small one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    min_by,
    percentile,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from claimloom.operators.joins import join_by_size
from claimloom.sources.scratch import stage

SHELLS_PER_DOUBLING = 16
# Points are rounded to multiples of 1 / GRID to limit the distinct values that an exact quartile has to count.
GRID = 1024
# The interquartile range of a standard normal distribution.
STANDARD_NORMAL_IQR = 1.349
POPULATIONS_PER_FILE = 2000


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for points with `population` and `vector` columns.

    `resolutions` gives the smallest meaningful spread for each coordinate. `coverage` is the fraction of a population
    assumed to be free of outliers. Iteration stops when no log determinant decreases by more than `tolerance`.
    """

    resolutions: Sequence[float]
    coverage: float = 0.6
    tolerance: float = 0.02
    reweighting_coverage: float = 0.975

    @property
    def dimension(self) -> int:
        return len(self.resolutions)

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate the `centre`, row-major `precision` matrix and `log_determinant` of each `population`."""
        quantised_vector = array(
            *(rint(col("vector")[i] * GRID) / GRID for i in range(self.dimension))
        )
        points = points.select("population", quantised_vector.alias("vector"))
        num_files = (
            points.select("population").distinct().count() // POPULATIONS_PER_FILE + 1
        )

        estimates = stage(self._starts(points).coalesce(num_files))
        while not estimates.where(
            coalesce(col("gain") > self.tolerance, lit(True))
        ).isEmpty():
            estimates = stage(self._concentrate(points, estimates).coalesce(num_files))

        best = min_by(
            struct("centre", "precision"), struct("log_determinant", "start")
        ).alias("best")
        raw_estimates = stage(
            estimates.groupBy("population")
            .agg(best)
            .select("population", "best.*")
            .coalesce(num_files)
        )
        return stage(self._reweight(points, raw_estimates).coalesce(num_files))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance between a row's `vector` and `centre`, using its `precision`."""
        deviations = [f"(vector[{i}] - centre[{i}])" for i in range(self.dimension)]
        terms = (
            f"{1 + (i != j)} * precision[{i * self.dimension + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in combinations_with_replacement(range(self.dimension), 2)
        )
        return greatest(expr(" + ".join(terms)), lit(0.0))

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates centred on the median: one scaled by the IQRs, one by the resolutions only."""
        axes = range(self.dimension)
        quartiles = array(
            *(percentile(col("vector")[i], [0.25, 0.5, 0.75]) for i in axes)
        )
        quartiles_df = points.groupBy("population").agg(quartiles.alias("quartiles"))
        variances = [
            f"start * pow((quartiles[{i}][2] - quartiles[{i}][0]) / {STANDARD_NORMAL_IQR}D, 2)"
            for i in axes
        ]
        return self._estimate(
            quartiles_df.withColumns(
                {"start": explode(lit([0, 1])), "gain": lit(None).cast("double")}
            ),
            centre=[f"quartiles[{i}][1]" for i in axes],
            covariance=[[variances[i] if i == j else "0D" for j in axes] for i in axes],
        ).select(
            "population",
            "start",
            "centre",
            "precision",
            "gain",
            col("gain").alias("log_determinant"),
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        distance_bin = floor(
            log2(self.squared_distance() + 1) * SHELLS_PER_DOUBLING
        ).alias("shell")
        binned_moments = (
            join_by_size(points, estimates, ["population"])
            .groupBy(
                "population",
                "start",
                col("log_determinant").alias("previous"),
                distance_bin,
            )
            .agg(self._moments())
            .groupBy("population", "start", "previous")
            .agg(
                sort_array(collect_list(struct("shell", "moments"))).alias("shells"),
                ceil(F.sum(col("moments")[0]) * self.coverage).alias("wanted"),
            )
        )

        def accumulate_bin(acc: Column, moments: Column) -> Column:
            fraction = least(lit(1.0), (col("wanted") - acc[0]) / moments[0])
            return zip_with(
                acc, moments, lambda total, moment: total + fraction * moment
            )

        subset_moments = aggregate(
            "shells.moments",
            array_repeat(lit(0.0), len(self._moment_pairs())),
            accumulate_bin,
        )
        new_estimates = self._from_moments(
            binned_moments.withColumn("moments", subset_moments), self.coverage
        )
        gain = (col("previous") - col("log_determinant")).alias("gain")
        return new_estimates.select(
            "population", "start", "centre", "precision", gain, "log_determinant"
        )

    def _reweight(self, points: DataFrame, raw_estimates: DataFrame) -> DataFrame:
        """Re-estimate from all points that are inliers under the raw estimate."""
        cutoff = chi_squared_quantile(self.reweighting_coverage, self.dimension)
        inliers = join_by_size(points, raw_estimates, ["population"]).where(
            self.squared_distance() <= cutoff
        )
        estimates = self._from_moments(
            inliers.groupBy("population").agg(self._moments()),
            self.reweighting_coverage,
        )
        return estimates.select("population", "centre", "precision", "log_determinant")

    def _moment_pairs(self) -> list[tuple[int, int]]:
        """Return the index pairs whose products are summed. Indices refer to the vector with a 1 prepended."""
        return list(combinations_with_replacement(range(self.dimension + 1), 2))

    def _moments(self) -> Column:
        factors = ["1D", *(f"vector[{i}]" for i in range(self.dimension))]
        sums = ", ".join(
            f"sum({factors[i]} * {factors[j]})" for i, j in self._moment_pairs()
        )
        return expr(f"array({sums})").alias("moments")

    def _from_moments(self, moments_df: DataFrame, coverage: float) -> DataFrame:
        """Estimate the mean and covariance, with a consistency correction for trimming a normal distribution."""
        consistency_factor = coverage / chi_squared_cdf(
            chi_squared_quantile(coverage, self.dimension), self.dimension + 2
        )
        mean = {}
        for index, (i, j) in enumerate(self._moment_pairs()):
            mean[i, j] = mean[j, i] = f"(moments[{index}] / moments[0])"
        axes = range(1, self.dimension + 1)
        covariance = [
            [
                f"{consistency_factor}D * ({mean[i, j]} - {mean[0, i]} * {mean[0, j]})"
                for j in axes
            ]
            for i in axes
        ]
        return self._estimate(moments_df, [mean[0, i] for i in axes], covariance)

    def _estimate(
        self, df: DataFrame, centre: list[str], covariance: list[list[str]]
    ) -> DataFrame:
        entries = (
            f"{entry} + {self.resolutions[i] ** 2}D" if i == j else entry
            for i, row in enumerate(covariance)
            for j, entry in enumerate(row)
        )
        inverse = _invert_matrix(expr(f"array({', '.join(entries)})"), self.dimension)
        return df.withColumn("centre", expr(f"array({', '.join(centre)})")).select(
            "*", inline(array(inverse))
        )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Compute the inverse (`precision`) and `log_determinant` of a positive definite matrix with the sweep operator."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def sweep(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            eliminated = entry - entries[i * size + k] * entries[k * size + j] / pivot
            return (
                when((i != k) & (j != k), eliminated)
                .when(i == j, -1 / pivot)
                .otherwise(entry / pivot)
            )

        return make_state(
            transform(entries, update_entry), state["log_determinant"] + log(pivot)
        )

    def finish(state: Column) -> Column:
        return make_state(
            transform(state["precision"], lambda entry: -entry),
            state["log_determinant"],
        )

    return aggregate(
        sequence(lit(0), lit(size - 1)), make_state(matrix, lit(0.0)), sweep, finish
    )


def chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    powers = (shape + n for n in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert `chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_squared_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high
