"""Estimates how long pending series will take to download."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import is_blank
from scanledger.functions.times import seconds_between
from scanledger.models.features import category_token, split_examples
from scanledger.operators.status import NETWORK_TIMEOUT
from scanledger.schemas import FINISHED

CATEGORICAL_COLUMNS = ("modality", "institutionname")
HASH_BUCKETS = 256

# Clamp predictions to between one millisecond and one year, regardless of feature values.
SHORTEST, LONGEST = 0.001, 365 * 86_400.0


def predict_transfer_time(series: DataFrame, attempts: DataFrame) -> DataFrame:
    """Predict transfer times for held-out ('test') and 'pending' series.

    The label is the duration of each series' first finished transfer. The model is a log-log ridge
    regression: time grows as a power of the image count, with a multiplier per modality and site. The log
    transform also limits the influence of outliers. Without training data, fall back to the network timeout.
    """
    finished = attempts.filter(
        (F.col("outcome") == FINISHED) & (F.col("ended_at") > F.col("started_at"))
    )
    seconds = seconds_between("started_at", "ended_at").cast("double")
    durations = finished.groupBy("seriesinstanceuid").agg(
        F.min_by(seconds, "seq").alias("actual_seconds")
    )
    examples = (
        series.join(durations, "seriesinstanceuid", "left")
        .filter(F.col("actual_seconds").isNotNull() | is_blank("download_status"))
        .select("series_id", "actual_seconds", "numberofimages", *CATEGORICAL_COLUMNS)
    )
    train_df, scoring_df = split_examples(examples, "actual_seconds")
    role = F.when(F.col("actual_seconds").isNull(), "pending").otherwise("test")
    return _predict(train_df, scoring_df).select(
        "series_id", role.alias("role"), "actual_seconds", "predicted_seconds"
    )


def _predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return scoring_df.withColumn(
            "predicted_seconds", F.lit(NETWORK_TIMEOUT.total_seconds())
        )

    regression = LinearRegression(
        labelCol="log_seconds", solver="normal", regParam=0.001
    )
    model = regression.fit(
        _with_features(train_df).withColumn("log_seconds", F.log("actual_seconds"))
    )
    estimate = F.least(F.greatest(F.exp("prediction"), F.lit(SHORTEST)), F.lit(LONGEST))
    return model.transform(_with_features(scoring_df)).withColumn(
        "predicted_seconds", F.round(estimate, 3)
    )


def _with_features(df: DataFrame) -> DataFrame:
    image_count = F.col("numberofimages")
    has_count = F.coalesce(image_count > 0, F.lit(False))
    numeric_features = {
        "log_images": F.when(has_count, F.log1p(image_count)).otherwise(0.0),
        "uncounted": ~has_count,
    }
    prepared = df.withColumns(
        {
            **numeric_features,
            "tokens": F.array(*[category_token(name) for name in CATEGORICAL_COLUMNS]),
        }
    )
    hashed = HashingTF(
        inputCol="tokens", outputCol="categories", numFeatures=HASH_BUCKETS
    ).transform(prepared)
    return VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    ).transform(hashed)
