"""Fitting Spark ML models."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tocsin.session import rebind_to_session, clone_session


def fit_model(estimator: Estimator, training_data: DataFrame) -> Transformer:
    """Fit `estimator` on `training_data` in a cloned Spark session.

    A model's training session is serialized with it to the executors, and a session that has ever
    observed metrics cannot be serialized. Training therefore needs its own session.
    """
    return estimator.fit(
        rebind_to_session(clone_session(training_data.sparkSession, {}), training_data)
    )
