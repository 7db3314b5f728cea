"""Check approximate jobs against exact results. The largest dataset is needed to make the sketches lossy."""

import os
from bisect import bisect_left, bisect_right

import pytest

from claimloom.jobs.filters.counts import approx_facet_claim_counts
from claimloom.jobs.plain_sql import build_plain_sql
from claimloom.jobs.positions.current import QUANTILES, approx_incurred_quantiles
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, test_data_dir, awkward_dir):
    return (
        os.path.join(test_data_dir, "sf0.1")
        if request.param == "large"
        else awkward_dir
    )


def test_approx_distinct_claim_counts_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(data_dir, build_plain_sql("exact_facet_claim_counts"))[1]
    }
    estimates = approx_facet_claim_counts(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        claim_rows, distinct_claims = exact[row[:3]]
        assert row.claim_rows == claim_rows
        assert abs(row.approx_claims - distinct_claims) <= max(
            2, 0.05 * distinct_claims
        )


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(data_dir, build_plain_sql("sorted_incurred_amounts"))[1]
    }
    estimates = approx_incurred_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        amounts = exact[row[:2]]
        assert row.claim_count == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )
