"""Predict the body part for series where it is missing."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.text import blank_to_null
from scanledger.models.features import (
    DECIMAL_PLACES,
    category_token,
    normalize_text,
    split_examples,
)

SETTING_COLUMNS = (
    "protocol_name",
    "modality",
    "convolution_kernel",
    "slice_thickness",
    "kvp",
    "scan_options",
)
HASH_BUCKETS = 1 << 14

# With the default smoothing of 1, the many empty hash buckets would outweigh the evidence for a rare label.
SMOOTHING = 0.01


def predict_body_part(series: DataFrame) -> DataFrame:
    """Classify held-out ('test') and 'unlabelled' series with naive Bayes over description words and settings.

    Predictions are null if there are no labelled series to train on.
    """
    label = blank_to_null(F.upper(F.trim("bodypartexamined")))
    examples = series.select(
        "series_id", label.alias("label"), "seriesdescription", *SETTING_COLUMNS
    )
    train_df, predict_df = split_examples(examples, "label")
    role = F.when(F.col("label").isNull(), "unlabelled").otherwise("test")
    return _predict(train_df, predict_df).select(
        "series_id", role.alias("role"), "label", "predicted", "confidence"
    )


def _predict(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return predict_df.withColumns(
            {"predicted": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        )

    # Scanners reuse a few protocols, so aggregate identical examples into weighted rows before processing text.
    weighted_examples = _with_features(
        train_df.groupBy("label", "seriesdescription", *SETTING_COLUMNS).count()
    )
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train_df)
    model = NaiveBayes(labelCol="class", weightCol="count", smoothing=SMOOTHING).fit(
        indexer.transform(weighted_examples)
    )

    scored = model.transform(_with_features(predict_df))
    predictions = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    ).transform(scored)
    return predictions.withColumn(
        "confidence",
        F.round(F.array_max(vector_to_array("probability")), DECIMAL_PLACES),
    )


def _with_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        normalize_text(F.coalesce("seriesdescription", F.lit(""))),
        F.lit(r"\p{L}\w*"),
        0,
    )
    tokenized = df.withColumn(
        "tokens",
        F.array_union(
            words, F.array(*[category_token(name) for name in SETTING_COLUMNS])
        ),
    )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS
    ).transform(tokenized)
