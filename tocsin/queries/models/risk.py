"""Predict the probability of an early ban for each new role, using creation-time features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_set, lit, log2, when

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.players import has_device
from tocsin.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    as_seconds,
    local_hour,
    window_start,
)
from tocsin.operators.joins import join_skewed
from tocsin.operators.ranking import first_per_key
from tocsin.operators.series import count_per_window
from tocsin.queries.models import TRAINING_END
from tocsin.queries.models.fitting import fit_model
from tocsin.storage import materialize

# A role is labelled as banned only if the ban occurs within this many seconds of its creation.
HORIZON = 2 * DAY
_FEATURE_COLUMNS = [
    "device",
    "platform",
    "upf",
    "time_of_day",
    "ip_crowd",
    "device_id_crowd",
]
_DECIMALS = 6


def _count_recent_creations(
    roles: DataFrame, key_column: str, seconds: int
) -> DataFrame:
    """Count roles created in the preceding `seconds` per `key_column` and minute, log-scaled."""
    window_spec = Window.partitionBy(key_column).orderBy("window_start")

    def cumulative_count(offset: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, -offset - 1)
        return coalesce(F.sum("roles").over(frame), lit(0))

    # Subtracting two cumulative sums keeps the cost independent of the lookback length.
    log_count = ceil(log2(1 + cumulative_count(0) - cumulative_count(seconds)))
    return count_per_window(roles, [key_column], MINUTE, "roles").select(
        key_column, "window_start", log_count.alias(f"{key_column}_crowd")
    )


def build_role_features(creations: DataFrame, bans: DataFrame) -> DataFrame:
    """Build each role's creation-time features and `banned` label (a ban within `HORIZON`).

    The features target account farms, which can be identified by device model, channel and a
    high number of roles created from one IP address or device.
    """
    roles = materialize(
        creations.filter(all_not_null("role_id", "mtime"))
        .transform(first_per_key, ["role_id"], ["mtime", "msg_id"])
        .select(
            *("role_id", "mtime", "device", "platform", "upf", "ip"),
            when(has_device(), col("device_id")).alias("device_id"),
            (local_hour("mtime", logs.HOME_TIME_ZONE) / 4)
            .cast("int")
            .alias("time_of_day"),
            window_start("mtime", MINUTE).alias("window_start"),
        ),
        "roles",
    )
    ban_times = bans.select("role_id", as_seconds("mtime").alias("banned_at"))
    in_horizon = (col("banned_at") - col("mtime")).between(0, HORIZON)
    banned = join_skewed(
        ban_times, roles.select("role_id", "mtime"), ["role_id"], "semi", in_horizon
    )
    labels = banned.selectExpr("role_id", "true AS banned").distinct()
    features = roles.join(labels, "role_id", "left")
    for key_column, seconds in (("ip", HOUR), ("device_id", WEEK)):
        recent_counts = _count_recent_creations(roles, key_column, seconds)
        features = join_skewed(
            features, recent_counts, [key_column, "window_start"], "left"
        )
    return features.fillna({"banned": False}).select(
        "role_id", "mtime", "banned", *_FEATURE_COLUMNS
    )


def score_roles(training: DataFrame, roles: DataFrame) -> DataFrame:
    """Fit a logistic regression on `training` and add the predicted `risk` to `roles`."""
    # Collapse roles with identical features and label into one weighted example.
    examples = materialize(
        training.groupBy(*_FEATURE_COLUMNS, "banned").count(), "risk-examples"
    )
    classes = examples.agg(collect_set("banned")).first()[0]
    if len(classes) < 2:
        return roles.withColumn("risk", lit(float(any(classes))))
    hasher = FeatureHasher(
        numFeatures=2**12,
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.02, maxIter=25, tol=1e-4
    )
    labelled = hasher.transform(examples).withColumn("label", col("banned").cast("int"))
    model = fit_model(estimator, labelled)
    risk = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    return model.transform(hasher.transform(roles)).select(
        *roles.columns, risk.alias("risk")
    )


def ban_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_END
) -> DataFrame:
    """Score roles created at or after `cutoff`, training on roles whose label was known by then."""
    creations = logs.read(spark, data_dir, "role_creations")
    roles = materialize(
        build_role_features(creations, logs.read(spark, data_dir, "ban_history")),
        "traits",
    )
    training = roles.filter(col("mtime") < cutoff - HORIZON)
    holdout = roles.filter(col("mtime") >= cutoff)
    return score_roles(training, holdout).select("role_id", "banned", "risk")
