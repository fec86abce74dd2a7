"""Predict an error's level from its text, so that errors without one can still raise alarms."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    sort_array,
    split,
)

from tocsin import logs
from tocsin.functions import errortext
from tocsin.operators.joins import join_lookup
from tocsin.queries.models import TRAINING_END
from tocsin.queries.models.fitting import fit_model
from tocsin.storage import materialize

MILDEST, FATAL = 1, 5
# Fallback prediction when there is no training data.
_DEFAULT_LEVEL = 3
_TEXT_COLUMNS = ["service", "signature", "detail_words"]


def _with_features(texts: DataFrame) -> DataFrame:
    """Add hashed `features` from the summary and detail tokens, tag, message and service."""
    signature = col("signature")
    categoricals = {
        "tag": errortext.tag(signature),
        "message": errortext.message(signature),
        "in": "service",
    }
    categorical_terms = (
        concat_ws(" ", lit(f"{name}:"), value) for name, value in categoricals.items()
    )
    tokens = concat(errortext.words(signature), split("detail_words", " "))
    tokenized = texts.withColumn("terms", concat(tokens, array(*categorical_terms)))
    hasher = HashingTF(
        numFeatures=2**13, binary=True, inputCol="terms", outputCol="features"
    )
    return hasher.transform(tokenized)


def predict_levels(training_data: DataFrame, texts: DataFrame) -> DataFrame:
    """Train on `training_data`, weighted by `count`, and add a `predicted_level` to `texts`."""
    distinct_levels = training_data.agg(collect_set("level")).first()[0]
    if len(distinct_levels) < 2:
        return texts.withColumn(
            "predicted_level", lit(min(distinct_levels, default=_DEFAULT_LEVEL))
        )
    labelled = _with_features(training_data).withColumn("label", col("level") - MILDEST)
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="count",
        standardization=False,
        regParam=1e-3,
        maxIter=30,
    )
    predicted_level = (col("prediction").cast("int") + MILDEST).alias("predicted_level")
    return (
        fit_model(estimator, labelled)
        .transform(_with_features(texts))
        .select(*_TEXT_COLUMNS, predicted_level)
    )


def error_level_prediction(
    spark: SparkSession, data_dir: str, training_end: int = TRAINING_END
) -> DataFrame:
    """Predict levels for errors at or after `training_end`, or lacking a timestamp or valid level.

    Numbers in the text do not predict the level, so training and scoring use each distinct
    combination of service, normalized summary and detail once, however many errors share it.
    """
    detail_words = sort_array(array_distinct(errortext.words(col("detail"))))
    is_training_row = col("level").between(MILDEST, FATAL) & (
        col("mtime") < training_end
    )
    errors = materialize(
        logs.read(spark, data_dir, "error_history")
        .select(
            "msg_id",
            "level",
            coalesce("child_app", lit("")).alias("service"),
            coalesce(errortext.signature(col("summary")), lit("")).alias("signature"),
            concat_ws(" ", detail_words).alias("detail_words"),
            coalesce(is_training_row, lit(False)).alias("teaches"),
        )
        .distinct(),
        "error-wordings",
    )
    training_data = errors.filter("teaches").groupBy(*_TEXT_COLUMNS, "level").count()
    scoring_data = errors.filter("NOT teaches")
    predictions = predict_levels(
        materialize(training_data, "level-examples"),
        scoring_data.select(*_TEXT_COLUMNS).distinct(),
    )
    scored_errors = join_lookup(
        scoring_data, materialize(predictions, "level-answers"), _TEXT_COLUMNS
    )
    return scored_errors.select("msg_id", "level", "predicted_level")
