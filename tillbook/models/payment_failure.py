"""Payment failure prediction."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.steps import normalize_discounts, standardize_labels
from tillbook.functions.dates import start_of_day
from tillbook.functions.labels import is_successful
from tillbook.models.logistic import fit_and_score
from tillbook.operators.staging import stage
from tillbook.schema import ROW_ID

# Categorical values are hashed, so the model has a fixed size regardless of cardinality and accepts unseen values.
NUM_HASHED_FEATURES = 4096
REGULARISATION_STRENGTH = 20.0

_CATEGORICAL_COLUMNS = ("category", "purchase_location", "city", "payment_method")


def predict_payment_failure(attempts: DataFrame, cutoff: date) -> DataFrame:
    """Train on the attempts loaded before ``cutoff``, and predict a ``failure_probability`` for each later one.

    Numeric features are bucketed, so that each iteration scans weighted feature combinations instead of every
    attempt. The number of combinations levels off as the data grows.

    :param attempts: raw rows, one per sale.
    """
    derived_features = {
        "price": _log_bucket(F.col("price")),
        "quantity": _log_bucket(F.col("quantity")),
        "discount": F.rint(F.col("discount") * 5) / 5,
        "unpriced": F.col("price").isNull(),
    }
    feature_cols = [*_CATEGORICAL_COLUMNS, *derived_features]
    features_df = stage(
        normalize_discounts(standardize_labels(attempts))
        .withColumns(derived_features)
        .select(
            *ROW_ID,
            *feature_cols,
            (~is_successful(F.col("payment_status"))).alias("failed"),
            (F.col("loaded_at") < start_of_day(cutoff)).alias("is_example"),
        )
    )
    train_df = (
        features_df.where("is_example")
        .groupBy(*feature_cols, F.col("failed").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    test_df = hasher.transform(features_df.where("not is_example"))
    scored = fit_and_score(
        hasher.transform(train_df),
        test_df,
        "failure_probability",
        REGULARISATION_STRENGTH,
    )
    return scored.select(*ROW_ID, "failed", "failure_probability")


def _log_bucket(amount: Column) -> Column:
    """Return the rounded ``log1p`` of an amount: finite for any input, and 0 for null or negative values."""
    return F.rint(F.log1p(F.least(F.greatest(amount, F.lit(0.0)), F.lit(1e12))))
