"""Ranks unchecked downloads by their risk of failing validation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import blank_to_null, is_blank
from scanledger.models.features import DECIMAL_PLACES, split_examples
from scanledger.operators.progress import is_downloaded
from scanledger.schemas import COMPLETE, DROPPED, FAILED, FINISHED, REFUSED
from scanledger.scratch import durable_checkpoint


def predict_validation_failure(series: DataFrame, attempts: DataFrame) -> DataFrame:
    """Score held-out ('test') and 'unchecked' downloads with a logistic regression on their transfer history.

    Without labeled training data, all downloads get the same score.
    """
    transfer_stats = attempts.groupBy("seriesinstanceuid").agg(
        F.bool_or(F.col("outcome") == DROPPED).alias("was_dropped"),
        F.bool_or(F.col("outcome") == REFUSED).alias("was_refused"),
        F.max("failed_responses").alias("failed_responses"),
        F.max(F.when(F.col("outcome") == FINISHED, F.col("images_received"))).alias(
            "delivered"
        ),
    )
    features = _risk_features()
    examples = (
        series.filter(
            is_downloaded()
            & (is_blank("validation") | F.col("validation").isin(FAILED, COMPLETE))
        )
        .join(transfer_stats, "seriesinstanceuid", "left")
        .select(
            "series_id",
            (blank_to_null("validation") == FAILED).alias("failed"),
            *[
                feature.eqNullSafe(True).alias(name)
                for name, feature in features.items()
            ],
        )
    )
    train_df, scoring_df = split_examples(examples, "failed")
    role = F.when(F.col("failed").isNull(), "unchecked").otherwise("test")
    return _predict(train_df, scoring_df, list(features)).select(
        "series_id", role.alias("role"), "failed", "risk"
    )


def _predict(
    train_df: DataFrame, scoring_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    if train_df.isEmpty():
        return scoring_df.withColumn("risk", F.lit(0.5))

    # The features and label are boolean, so any training set aggregates to at most 128 weighted rows.
    weighted_df = train_df.groupBy(
        F.col("failed").cast("double").alias("label"), *feature_cols
    ).count()
    weighted_df = durable_checkpoint(
        weighted_df.repartition(1).sortWithinPartitions(*weighted_df.columns)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    predictions = regression.fit(assembler.transform(weighted_df)).transform(
        assembler.transform(scoring_df)
    )
    return predictions.withColumn(
        "risk", F.round(vector_to_array("probability")[1], DECIMAL_PLACES)
    )


def _risk_features() -> dict[str, Column]:
    missing_images = F.col("numberofimages").cast("long") - F.col("delivered")
    return {
        "was_dropped": F.col("was_dropped"),
        "was_refused": F.col("was_refused"),
        "had_failure": F.col("failed_responses") > 0,
        "had_several_failures": F.col("failed_responses") > 1,
        "came_short": missing_images > 0,
        "cannot_be_compared": missing_images.isNull(),
    }
