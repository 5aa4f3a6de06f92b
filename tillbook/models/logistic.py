"""Logistic regression that also handles empty and single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.operators.staging import stage

MAX_ITERATIONS = 50
TOLERANCE = 1e-5


def fit_and_score(
    train_df: DataFrame, test_df: DataFrame, output_col: str, l2_penalty: float
) -> DataFrame:
    """Fit on ``train_df`` and add the positive-class probability to ``test_df`` as ``output_col``.

    :param train_df: a ``features`` vector, a boolean ``label`` and the ``weight`` of each example.
    :param l2_penalty: the ridge penalty on the summed loss. It is not scaled by the number of examples, so it
        shrinks the coefficients of rare features and has less effect as the training set grows.
    """
    train_df = stage(
        train_df.select(
            "features", F.col("label").cast("double"), F.col("weight").cast("double")
        )
    )
    total_weight, positive_weight = train_df.agg(
        sum_or_zero("weight"), sum_or_zero(F.col("weight") * F.col("label"))
    ).first()
    if positive_weight in (0, total_weight):
        return test_df.withColumn(
            output_col, F.lit((positive_weight + 1) / (total_weight + 2))
        ).drop("features")
    model = LogisticRegression(
        weightCol="weight",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(train_df)
    scored = model.transform(test_df).withColumn(
        output_col, vector_to_array(F.col("_probabilities"))[1]
    )
    return scored.drop("features", "_probabilities")
