"""Fit and save the linear next-day model, in closed form or by gradient descent."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stationcast import schemas
from stationcast.models.lag_regression import INTERCEPT, compute_lag_moments
from stationcast.models.optimizer import AdamW
from stationcast.models.progress import CheckpointStore
from stationcast.models.store import write_configuration
from stationcast.plans.reports import log
from stationcast.settings import DAILY_LAGS, WindowSpec
from stationcast.sources.metadata import DEFAULT_TARGET
from stationcast.sources.tables import create_local_dataframe
from stationcast.sources.versions import new_version


def fit_ridge(
    series: DataFrame,
    model_folder: str,
    lags: Sequence[int] = DAILY_LAGS,
    penalty: float = 0.1,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit and save a ridge regression, and return its weights and objective value.

    If there are no training examples, saves nothing and returns an empty DataFrame.
    """
    spark = series.sparkSession
    moments = compute_lag_moments(series, lags)
    rows = []
    if moments.n_examples:
        intercept, weights = moments.ridge(penalty)
        objective = (
            moments.mean_squared_error(weights, intercept) + penalty * weights @ weights
        )
        lag_weights = {INTERCEPT: intercept, **dict(zip(lags, weights))}
        _save_model(spark, model_folder, "ridge", lag_weights, target)
        rows = [
            (lag, weight, moments.n_examples, objective)
            for lag, weight in lag_weights.items()
        ]
    schema = "lag_days int, weight double, n_examples bigint, objective double"
    return create_local_dataframe(spark, rows, schema)


def fit_by_epochs(
    series: DataFrame,
    model_folder: str,
    checkpoint_folder: str,
    epochs: int = 40,
    lags: Sequence[int] = DAILY_LAGS,
    optimizer: AdamW = AdamW(),
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit and save a model with no intercept, using one full-batch gradient update per epoch.

    Returns each epoch's pre-update loss and post-update weights. Every completed epoch is
    checkpointed, and training resumes from an existing checkpoint for the same data.
    """
    spark = series.sparkSession
    moments = compute_lag_moments(series, lags)
    history = []
    if moments.n_examples:
        checkpoints = CheckpointStore(
            spark, checkpoint_folder, f"lags {list(lags)}, {optimizer}", moments.sums
        )
        state, history = checkpoints.resume(np.zeros(len(lags)), epochs)
        for epoch in range(state.steps, epochs):
            loss = moments.mean_squared_error(state.weights)
            state = optimizer.step(state, moments.gradient(state.weights))
            history.append((epoch, loss, state.weights.tolist()))
            checkpoints.store(state, history)
            log.info("epoch %d: mean loss %.4f", epoch, loss)
        _save_model(
            spark, model_folder, "adamw", dict(zip(lags, state.weights)), target
        )
    return create_local_dataframe(
        spark, history, "epoch int, mean_loss double, weights array<double>"
    )


def _save_model(
    spark: SparkSession, folder: str, name: str, weights: dict[int, float], target: str
) -> None:
    rows = [(name, lag, weight) for lag, weight in weights.items()]
    spec = WindowSpec(
        horizon=1, context=1, lags=[lag for lag in weights if lag != INTERCEPT]
    )
    with new_version(spark, folder) as version:
        create_local_dataframe(spark, rows, schemas.LAG_MODELS).coalesce(
            1
        ).write.parquet(f"{version}/model")
        write_configuration(spark, version, "lags", spec, target)
