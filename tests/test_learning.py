"""Tests for the ML models: holdout accuracy, target leakage and edge cases."""

from datetime import date
from decimal import Decimal
from itertools import product
from math import isfinite, log1p
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimloom import load_model
from claimloom.jobs.learning.closing_incurred import (
    predict_closing_incurred,
    predict_final_cost,
)
from claimloom.jobs.learning.critical_errors import predict_critical_errors, score_rows
from claimloom.jobs.learning.unusual_listings import unusual_bordereaux
from claimloom.jobs.plain_sql import build_plain_sql
from claimloom.vocabulary import PERIOD, UMR
from tests.small_book import make_claim_x
from tests.support import assert_matches_sql, to_multiset, run_sql, values, write_tables

SINCE = date(2024, 7, 1)
INJECTED_ANOMALIES = {
    ("B1", 9): "claim_rows",
    ("B2", 12): "paid",
    ("B3", 5): "billed",
    ("B4", 3): "paid",
    ("B5", 1): "paid",
}


def test_critical_rows_score_higher_in_holdout_periods(spark, sample_dir):
    scored_rows = predict_critical_errors(spark, sample_dir).collect()
    positive_scores, negative_scores = (
        [row.score for row in scored_rows if row.is_critical is label]
        for label in (True, False)
    )
    area_under_curve = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert len(positive_scores) >= 30 and area_under_curve >= 0.7


def test_scores_all_recent_rows_without_target_leakage(spark, awkward_dir):
    model = load_model(spark, awkward_dir)
    scored_df = score_rows(model.claims, model.integrity_results, SINCE)
    assert_matches_sql(scored_df.drop("score"), awkward_dir, "recent_row_outcomes")
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))

    training_ids_df = model.claims.where(col(PERIOD) < SINCE).select(
        col("id").alias("data_row_id")
    )
    scored_without_labels_df = score_rows(
        model.claims,
        model.integrity_results.join(training_ids_df, "data_row_id"),
        SINCE,
    )
    assert dict(
        scored_without_labels_df.drop("is_critical").collect()
    ) == pytest.approx(dict(scored_df.drop("is_critical").collect()))


def test_scores_are_constant_for_single_class_training_data(small_model):
    assert values(
        score_rows(small_model.claims, small_model.integrity_results, date(2024, 2, 1)),
        "score",
    ) == [1, 1]


def test_predicted_costs_have_lower_error_than_initial_estimates(spark, sample_dir):
    initial_estimates = {
        row[:2]: row[3]
        for row in run_sql(sample_dir, build_plain_sql("new_claim_outcomes"))[1]
    }
    settled_claims = [
        row
        for row in predict_closing_incurred(spark, sample_dir).collect()
        if row.closing_incurred is not None
    ]

    def mean_absolute_log_error(get_estimate):
        return mean(
            abs(log1p(max(get_estimate(row), 0)) - log1p(max(row.closing_incurred, 0)))
            for row in settled_claims
        )

    assert len(settled_claims) >= 100
    assert mean_absolute_log_error(
        lambda row: row.predicted_incurred
    ) < mean_absolute_log_error(lambda row: initial_estimates[row[:2]])


def test_every_new_claim_gets_a_finite_non_negative_prediction(spark, awkward_dir):
    predictions = predict_closing_incurred(spark, awkward_dir).collect()
    expected = run_sql(awkward_dir, build_plain_sql("new_claim_outcomes"))[1]
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        row[:3] for row in expected
    )
    assert all(
        isfinite(row.predicted_incurred) and row.predicted_incurred >= 0
        for row in predictions
    )


def test_cost_model_trains_only_on_periods_before_cutoff(spark, tmp_path):
    def make_claim_history(claim_number, open_month, close_month, growth):
        opening_fields = {
            "claim_reference": f"C{claim_number}",
            "total_incurred": 1000 + claim_number,
            PERIOD: date(2024, open_month, 28),
        }
        closing_fields = opening_fields | {
            "total_incurred": growth * (1000 + claim_number),
            PERIOD: date(2024, close_month, 28),
        }
        return [
            make_claim_x(2 * claim_number, **opening_fields, claim_status="open"),
            make_claim_x(2 * claim_number + 1, **closing_fields),
        ]

    closed_before_cutoff = [
        row
        for claim_number in range(20)
        for row in make_claim_history(claim_number, 1, 6, growth=2)
    ]
    closed_after_cutoff = [
        row
        for claim_number in range(20, 60)
        for row in make_claim_history(claim_number, 1, 8, growth=7)
    ]
    data_dir = write_tables(
        tmp_path,
        claims=closed_before_cutoff
        + closed_after_cutoff
        + make_claim_history(60, 7, 9, growth=7),
    )
    (prediction,) = predict_final_cost(
        load_model(spark, data_dir).claims, SINCE
    ).collect()
    assert (prediction.closing_incurred, prediction.predicted_incurred) == (
        Decimal(7420),
        pytest.approx(2120, rel=0.01),
    )


def test_cost_model_does_not_treat_consistently_high_growth_as_an_outlier(
    spark, tmp_path
):
    def make_claim_history(claim_number, open_month, cause, growth):
        opening_fields = {
            "claim_reference": f"C{claim_number}",
            "cause_of_loss": cause,
            PERIOD: date(2024, open_month, 28),
        }
        closing_fields = opening_fields | {
            "total_incurred": 100 * growth,
            PERIOD: date(2024, open_month + 1, 28),
        }
        return [
            make_claim_x(2 * claim_number, **opening_fields, claim_status="open"),
            make_claim_x(2 * claim_number + 1, **closing_fields),
        ]

    claim_specs = (
        [(1, "injury", 50)] * 30
        + [(1, "theft", 1)] * 30
        + [(1, "theft", 10**6), (7, "injury", 1), (7, "theft", 1)]
    )
    data_dir = write_tables(
        tmp_path,
        claims=[
            row
            for n, spec in enumerate(claim_specs)
            for row in make_claim_history(n, *spec)
        ],
    )
    predictions = values(
        predict_final_cost(load_model(spark, data_dir).claims, SINCE),
        "predicted_incurred",
    )
    assert predictions == [pytest.approx(100, rel=0.1), pytest.approx(5000, rel=0.1)]


def make_listings_with_anomalies():
    """Generate a year of claims and billing rows for 30 synthetic contracts, applying `INJECTED_ANOMALIES`."""
    rng, claims, billing = Random(5), [], []
    for contract, month in product(range(30), range(1, 13)):
        umr = f"B{contract}"
        period = date(2024, month, 28)
        anomalous_measure = INJECTED_ANOMALIES.get((f"B{contract}", month))
        paid = (
            10**9
            if anomalous_measure == "paid"
            else rng.randint(900, 1100) * (contract + 1)
        )
        row = {
            UMR: umr,
            PERIOD: period,
            "paid_this_month_indemnity": paid,
            "reserve_fees": rng.randint(90, 110),
        }
        row_count = 1 if anomalous_measure == "claim_rows" else rng.randint(18, 22)
        claims += [row | {"claim_reference": f"C{n}"} for n in range(row_count)]
        billing.append(
            {
                "umr": umr,
                PERIOD: period,
                "amount": (
                    -4000 if anomalous_measure == "billed" else rng.randint(450, 550)
                ),
            }
        )
    claims += [{UMR: "B0"}, {PERIOD: date(2024, 1, 31)}]
    return {
        "claims": [{"id": n, **row} for n, row in enumerate(claims)],
        "billing": billing,
    }


@pytest.fixture(scope="module")
def scored_listings(spark, tmp_path_factory):
    return unusual_bordereaux(
        spark,
        write_tables(
            tmp_path_factory.mktemp("listings"), **make_listings_with_anomalies()
        ),
    ).collect()


def test_scores_all_listings_and_flags_injected_anomalies(scored_listings):
    flagged = {
        (row.umr, row.month_start.month): row.unusual_measures
        for row in scored_listings
        if row.needs_review
    }
    assert len(scored_listings) == 30 * 12 and all(
        row.score is not None for row in scored_listings
    )
    assert all(
        measure in flagged[listing] for listing, measure in INJECTED_ANOMALIES.items()
    )
    # An anomalous first listing distorts the baseline, so the next normal listings may also be flagged.
    assert flagged.keys() - INJECTED_ANOMALIES.keys() <= {("B5", 2), ("B5", 3)}


def test_later_months_and_resubmitted_rows_do_not_change_scores(
    spark, tmp_path, scored_listings
):
    tables = {
        name: [row for row in rows if row.get(PERIOD, SINCE) < SINCE]
        for name, rows in make_listings_with_anomalies().items()
    }
    tables["claims"] += [row | {"id": -1 - row["id"]} for row in tables["claims"][::7]]
    before_cutoff_df = unusual_bordereaux(spark, write_tables(tmp_path, **tables))
    assert to_multiset(before_cutoff_df) == to_multiset(
        row for row in scored_listings if row.month_start < SINCE
    )


def test_anomalies_are_detected_per_currency(spark, tmp_path):
    def make_payment_row(month, currency, amount):
        key_fields = {"settlement_currency": currency, "claim_reference": currency}
        return {
            UMR: "B0",
            PERIOD: date(2024, month, 28),
            "paid_this_month_indemnity": amount,
            **key_fields,
        }

    rows = [make_payment_row(month, "JPY", 10**8) for month in range(1, 5)]
    rows += [
        make_payment_row(month, "GBP", amount)
        for month, amount in enumerate([100, 100, 100, 10_000], 1)
    ]
    data_dir = write_tables(
        tmp_path, claims=[{"id": n, **row} for n, row in enumerate(rows)]
    )
    listings_df = unusual_bordereaux(spark, data_dir)
    flagged_df = listings_df.where("needs_review").select(
        F.month("month_start"), "currency", "value", "usual_value"
    )
    assert to_multiset(flagged_df) == to_multiset([(4, "GBP", 10_000, 100)])


def test_few_realistic_listings_are_flagged(spark, sample_dir):
    assert (
        0 < mean(values(unusual_bordereaux(spark, sample_dir), "needs_review")) < 0.05
    )
