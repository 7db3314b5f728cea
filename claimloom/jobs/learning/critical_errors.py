"""Predict which claims rows contain a critical error, to prioritize unchecked rows for review."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit

from claimloom.functions.logic import any_of, is_true
from claimloom.functions.severity import CRITICAL
from claimloom.functions.status import RESERVE_COLUMNS, is_open
from claimloom.model import load_model
from claimloom.operators.severity import get_row_severity_levels
from claimloom.sources.scratch import checkpoint
from claimloom.vocabulary import PERIOD, STORED_CONTRACT_KEY, UMR

ESSENTIAL_COLUMNS = (UMR, "claim_reference", "total_incurred")
EXPECTED_COLUMNS = (
    STORED_CONTRACT_KEY,
    "claim_status",
    "date_of_loss_from",
    "settlement_currency",
)

# Keeps a feature's coefficient finite even if every row with that feature is critical.
REGULARIZATION = 1e-4


def predict_critical_errors(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the probability of a critical error for rows in recent periods, training on earlier checked rows."""
    model = load_model(spark, data_dir)
    return score_rows(model.claims, model.integrity_results, since)


def score_rows(
    claims: DataFrame, integrity_results: DataFrame, since: date
) -> DataFrame:
    """Return the `id`, `is_critical` label (if known) and `score` of every row with a period on or after `since`.

    Fits a logistic regression on binary warning features. Rows with the same features and label are pre-aggregated
    into one weighted example, so the cost per iteration is independent of the row count.
    """
    features = warning_features()
    labels = get_row_severity_levels(integrity_results).select(
        "id", (col("level") == CRITICAL).alias("is_critical")
    )
    feature_rows = claims.select(
        "id",
        PERIOD,
        *(is_true(condition).alias(name) for name, condition in features.items()),
    )
    historical_rows = feature_rows.where(col(PERIOD) < since).join(labels, "id")
    recent_rows = feature_rows.where(col(PERIOD) >= since).join(labels, "id", "left")

    training_data = checkpoint(
        historical_rows.groupBy(
            *features, col("is_critical").cast("double").alias("label")
        ).count()
    )
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return recent_rows.select(
            "id", "is_critical", lit(min_label or 0.0).alias("score")
        )

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-4
    )
    predictions = regression.fit(assembler.transform(training_data)).transform(
        assembler.transform(recent_rows)
    )
    return predictions.select(
        "id", "is_critical", vector_to_array("probability")[1].alias("score")
    )


def warning_features() -> dict[str, Column]:
    """Return row-level data quality checks as boolean features. Their weights are learned by the model."""
    total = col("total_incurred")
    loss_date = col("date_of_loss_from")

    def has_total_mismatch(measure: str) -> Column:
        components = (
            col(f"{prefix}_{measure}")
            for prefix in ("previously_paid", "paid_this_month", "reserve")
        )
        return col(f"total_incurred_{measure}") != sum(components)

    return {
        "lacks_essential_value": any_of(map(isnull, ESSENTIAL_COLUMNS)),
        "lacks_expected_value": any_of(map(isnull, EXPECTED_COLUMNS)),
        "lacks_reserve": any_of(map(isnull, RESERVE_COLUMNS)),
        "negative_reserve": least(*RESERVE_COLUMNS) < 0,
        "negative_total": total < 0,
        "total_disagrees": total
        != col("total_incurred_indemnity") + col("total_incurred_fees"),
        "indemnity_disagrees": has_total_mismatch("indemnity"),
        "fees_disagree": has_total_mismatch("fees"),
        "closed_with_reserve": ~is_open() & (greatest(*RESERVE_COLUMNS) > 0),
        "loss_before_cover": loss_date < col("risk_inception_date"),
        "loss_after_cover": loss_date > col("risk_expiry_date"),
        "claimed_before_loss": col("date_claim_made") < loss_date,
    }
