"""Predict the final cost of newly reported claims to identify likely under-reserving."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from claimloom.functions.keys import normalize_code
from claimloom.functions.logic import is_true
from claimloom.functions.money import null_to_zero
from claimloom.functions.text import fold, is_one_of
from claimloom.operators.claims import (
    CLAIM_KEY_COLUMNS,
    REPORT_ORDER,
    select_claim_reports,
)
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import read_table
from claimloom.vocabulary import PERIOD

# Statuses of settled claims. Withdrawn and denied claims are excluded because they do not reflect final costs.
SETTLED_STATUSES = ("c", "cl", "clre", "closed", "re-closed")

CATEGORICAL_COLUMNS = (
    "risk_code",
    "cause_of_loss",
    "litigation_status",
    "severity_of_loss",
)
# Feature hashing handles unseen categories. The feature count is small enough for Spark to fit in a single pass.
NUM_HASHED_FEATURES = 512
REGULARIZATION = 0.05


def predict_closing_incurred(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each recently opened claim's final cost from its first report, training on previously settled claims."""
    return predict_final_cost(read_table(spark, data_dir, "claims"), since)


def predict_final_cost(
    claims: DataFrame, since: date, huber_delta: float = 0.3, num_refits: int = 3
) -> DataFrame:
    """Return `predicted_incurred` and any actual `closing_incurred` for claims opened unsettled on or after `since`.

    Fits a ridge regression to the log growth factor of initial estimates, using only data from before `since`. Huber
    loss penalizes residuals above `huber_delta` linearly rather than quadratically, which limits the influence of
    outliers while still fitting claim types with consistently high growth. The loss is approximated with `num_refits`
    rounds of iteratively reweighted least squares.
    """
    histories = checkpoint(_build_claim_histories(claims, since))
    new_claims = histories.where(col(PERIOD) >= since)
    log_growth = _log_amount("settled_earlier_at") - col("log_estimate")
    training_data = histories.where(isnotnull("settled_earlier_at")).withColumn(
        "label", log_growth
    )

    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = new_claims.withColumn("prediction", lit(min_label or 0.0))
    else:
        hasher = FeatureHasher(
            inputCols=list(_feature_columns()),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        training_data = hasher.transform(training_data)
        regression = LinearRegression(
            regParam=REGULARIZATION, solver="normal", weightCol="weight"
        )
        weight = huber_delta / greatest(
            F.abs(col("label") - col("prediction")), lit(huber_delta)
        )
        fitted_model = regression.fit(training_data.withColumn("weight", lit(1.0)))
        for _ in range(num_refits):
            fitted_model = regression.fit(
                fitted_model.transform(training_data)
                .withColumn("weight", weight)
                .drop("prediction")
            )
        predictions = fitted_model.transform(hasher.transform(new_claims))
    predicted_amount = greatest(
        expm1(col("log_estimate") + col("prediction")), lit(0.0)
    )
    return predictions.select(
        *CLAIM_KEY_COLUMNS,
        "closing_incurred",
        predicted_amount.alias("predicted_incurred")
    )


def _build_claim_histories(claims: DataFrame, since: date) -> DataFrame:
    """Return each initially unsettled claim's first period, features, and settled amounts before `since` and now."""
    is_settled = is_true(is_one_of("claim_status", SETTLED_STATUSES))
    report_fields = struct(
        PERIOD,
        is_settled.alias("settled"),
        *CATEGORICAL_COLUMNS,
        "total_incurred",
        "total_incurred_fees"
    )
    reports = select_claim_reports(
        claims.where(isnotnull("total_incurred")),
        report_fields.alias("facts"),
        when(is_settled, col("total_incurred")).alias("settled_at"),
    )
    sort_key = struct(*REPORT_ORDER)
    histories = reports.groupBy(*CLAIM_KEY_COLUMNS).agg(
        min_by("facts", sort_key).alias("first"),
        max_by("settled_at", when(col(PERIOD) < since, sort_key)).alias(
            "settled_earlier_at"
        ),
        max_by("settled_at", sort_key).alias("closing_incurred"),
    )
    return (
        histories.select("*", "first.*")
        .drop("first")
        .where(~col("settled"))
        .withColumns(_feature_columns())
    )


def _feature_columns() -> dict[str, Column]:
    fee_share = null_to_zero(try_divide("total_incurred_fees", "total_incurred")).cast(
        "double"
    )
    return {
        **{name: fold(normalize_code(name)) for name in CATEGORICAL_COLUMNS},
        "log_estimate": _log_amount("total_incurred"),
        "lacks_estimate": col("total_incurred") <= 0,
        "fee_share": greatest(least(fee_share, lit(1.0)), lit(0.0)),
    }


def _log_amount(column: str) -> Column:
    return log1p(greatest(column, lit(0)))
