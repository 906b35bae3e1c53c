"""The default forecaster: direct multi-step regression from past to future anomalies.

All steps are predicted at once, so forecasting takes a single pass over the windows. The weights
are shared by all series. Per-category effects (bias and volatility) are stored in a table and
joined to the windows, since there are as many categories as stations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stationcast.functions.arrays import float_nan
from stationcast.functions.calendar import time_features_at
from stationcast.functions.tensors import slice_batches, to_arrow, to_numpy
from stationcast.models.anomalies import MAX_ANOMALY, describe, feature_count
from stationcast.models.totals import sum_statistics
from stationcast.operators.inference import (
    NO_CATEGORY,
    ModelFunction,
    category_or_default,
    position_or_nan,
    run_model,
)
from stationcast.operators.lookup import LookupTable
from stationcast.operators.windows import Sampler, extract_windows, every_horizon
from stationcast.settings import LOCATION_COLUMNS, NUM_SAMPLE_PATHS, WindowSpec
from stationcast.storage import files
from stationcast.storage.scratch import checkpointed

_INPUT_COLUMNS = ("past", "calendar", "position")
_EFFECTS_SCHEMA = "category bigint, bias double, volatility double"
_WINDOWS_PER_SLICE = 128

# Prior strengths, as the number of windows at which data and prior carry equal weight. Estimates
# are shrunk towards zero weights, independent steps, zero bias and the global volatility.
_WEIGHT_PRIOR = 100.0
_COVARIANCE_PRIOR = 5.0
_BIAS_PRIOR = 100.0
_VOLATILITY_PRIOR = 20.0

# Values are rounded to a multiple of this step before being summed over windows. This keeps the
# sums exact, so the fit is bitwise reproducible regardless of partitioning.
_QUANTIZATION_STEP = 2.0**-6


@dataclass(frozen=True)
class SharedWeights:
    """Weights shaped (feature, step), with the residual covariance and degrees of freedom."""

    weights: np.ndarray
    covariance: np.ndarray
    dof: float

    def locate(
        self, batch: dict[str, np.ndarray], spec: WindowSpec
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted mean and residual scale factor for each window."""
        seasonal, scale, features = describe(batch, spec)
        anomalies = features @ self.weights + batch["bias"][:, None] * self.deviations
        return seasonal + scale * anomalies, scale * batch["volatility"][:, None]

    @property
    def deviations(self) -> np.ndarray:
        """Residual standard deviation at each forecast step."""
        return np.sqrt(np.diag(self.covariance))


@dataclass(frozen=True)
class RegressionForecaster:
    """A fitted model: the shared weights and the table of category effects."""

    family: ClassVar[str] = "regression"
    spec: WindowSpec
    shared: SharedWeights
    effects: DataFrame
    training_loss: float | None

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        spec: WindowSpec = WindowSpec(),
        sampler: Sampler = every_horizon,
    ) -> "RegressionForecaster":
        """Fit on sampled windows, which tile all series by default. Missing labels are masked."""
        examples = checkpointed(
            _build_examples(extract_windows(series, "train", spec, sampler), spec)
        )
        weights, covariance = _solve_ridge(examples, spec)
        residuals = checkpointed(_residuals_by_category(examples, weights, covariance))
        loss, kurtosis = residuals.selectExpr(
            "try_divide(sum(loss), sum(n))",
            "try_divide(sum(fourth) * sum(n), pow(sum(second), 2))",
        ).first()
        # A Student-t distribution has an excess kurtosis of 6 / (dof - 4).
        dof = 4 + 6 / max((kurtosis or 0) - 3, 1 / 16)
        steps = spec.horizon
        effects = residuals.filter(col("category") != NO_CATEGORY).selectExpr(
            "category",
            f"first / (n + {_BIAS_PRIOR * steps}D) AS bias",
            f"sqrt(1 + (second - n) / (n + {_VOLATILITY_PRIOR * steps}D)) AS volatility",
        )
        return cls(spec, SharedWeights(weights, covariance, dof), effects, loss)

    def predict(self, windows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, the mean `prediction` and `spread` (standard deviation) per step."""
        spec, shared = self.spec, self.shared

        def predict_moments(batch: dict[str, np.ndarray]) -> np.ndarray:
            mean, scale = shared.locate(batch, spec)
            return np.stack([mean, scale * shared.deviations], axis=1)

        moments = self._run(windows, predict_moments, keep_cols, seed=0)
        return moments.selectExpr(
            *keep_cols, "paths[0] AS prediction", "paths[1] AS spread"
        )

    def sample(
        self,
        windows: DataFrame,
        keep_cols: Sequence[str],
        n: int = NUM_SAMPLE_PATHS,
        seed: int = 0,
    ) -> DataFrame:
        """Return `keep_cols` and `n` independent sample paths from a multivariate Student-t."""
        spec, shared = self.spec, self.shared
        cholesky_factor = np.linalg.cholesky(shared.covariance).T

        def sample_noise(window_seed: int) -> np.ndarray:
            rng = np.random.default_rng(window_seed)
            tail_scale = np.sqrt((shared.dof - 2) / rng.chisquare(shared.dof, (n, 1)))
            return tail_scale * (
                rng.standard_normal((n, spec.horizon)) @ cholesky_factor
            )

        def sample_paths(batch: dict[str, np.ndarray]) -> np.ndarray:
            mean, scale = shared.locate(batch, spec)
            noise = np.stack(
                [sample_noise(window_seed) for window_seed in batch["seed"].tolist()]
            )
            return mean[:, None] + scale[:, None] * noise

        return self._run(windows, sample_paths, keep_cols, seed)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the shared weights as JSON and the effects as Parquet."""
        params = {
            "weights": self.shared.weights.tolist(),
            "covariance": self.shared.covariance.tolist(),
            "dof": self.shared.dof,
            "training_loss": self.training_loss,
        }
        files.write_json(spark, f"{folder}/weights.json", params)
        self.effects.write.parquet(f"{folder}/category_effects")

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, spec: WindowSpec
    ) -> "RegressionForecaster":
        """Load a model saved by `write`."""
        params = files.read_json(spark, f"{folder}/weights.json")
        weights = np.array(params["weights"])
        covariance = np.array(params["covariance"])
        shared = SharedWeights(weights, covariance, params["dof"])
        effects = spark.read.schema(_EFFECTS_SCHEMA).parquet(
            f"{folder}/category_effects"
        )
        return cls(spec, shared, effects, params["training_loss"])

    def _run(
        self,
        windows: DataFrame,
        model_fn: ModelFunction,
        keep_cols: Sequence[str],
        seed: int,
    ) -> DataFrame:
        # Seed each window separately so that its sample paths do not depend on batching.
        window_seed = shiftrightunsigned(
            xxhash64(lit(seed), "item_id", "split_point"), 1
        )
        inputs = (
            LookupTable(self.effects, ["category"])
            .join(_with_inputs(windows, self.spec), "left", ["item_id", "split_point"])
            .fillna({"bias": 0.0, "volatility": 1.0})
            .withColumn("seed", window_seed)
        )
        input_cols = [*_INPUT_COLUMNS, "bias", "volatility", "seed"]
        return run_model(inputs, model_fn, input_cols, keep_cols, self.spec.horizon)


def _with_inputs(windows: DataFrame, spec: WindowSpec) -> DataFrame:
    """Add `calendar`, `category` and `position`; features disabled in `spec` are set to unknown."""
    unknown_position = array_repeat(float_nan(), len(LOCATION_COLUMNS))
    return windows.withColumns(
        {
            "calendar": time_features_at("start_date", col("split_point")),
            "category": (
                category_or_default()
                if spec.static_categorical
                else expr(f"{NO_CATEGORY}L")
            ),
            "position": position_or_nan() if spec.static_real else unknown_position,
        }
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _build_examples(windows: DataFrame, spec: WindowSpec) -> DataFrame:
    """Return each window's category, features and labels. Labels excluded from the loss are NaN."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _WINDOWS_PER_SLICE):
            seasonal, scale, features = describe(
                {name: to_numpy(batch[name]) for name in _INPUT_COLUMNS}, spec
            )
            anomalies = (to_numpy(batch["future"]) - seasonal) / np.where(
                scale > 0, scale, np.nan
            )
            labels = anomalies.clip(-MAX_ANOMALY, MAX_ANOMALY)
            arrays = [
                to_arrow(_quantize(array).astype(np.float32))
                for array in (features, labels)
            ]
            yield pa.record_batch(
                [batch["category"], *arrays], ["category", "features", "labels"]
            )

    inputs = _with_inputs(windows, spec).select("category", "future", *_INPUT_COLUMNS)
    schema = "category bigint, features array<float>, labels array<float>"
    return inputs.mapInArrow(featurize, schema)


def _solve_ridge(
    examples: DataFrame, spec: WindowSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge weights on each step's labelled windows and estimate the residual covariance."""
    n_features = feature_count(spec)
    steps = spec.horizon
    shapes = [
        (steps, n_features, n_features),
        (steps, n_features, 1),
        (n_features + steps,) * 2,
    ]
    sizes = [int(np.prod(shape)) for shape in shapes]

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        features, labels = (
            to_numpy(batch[name]).astype(float) for name in ("features", "labels")
        )
        present = ~np.isnan(labels)
        is_complete = present.all(axis=1)
        augmented = np.hstack([features[is_complete], labels[is_complete]])
        joint = augmented.T @ augmented
        incomplete = features[~is_complete]
        per_step_gram = (
            present[~is_complete].T[:, None, :] * incomplete.T
        ) @ incomplete
        gram = joint[:n_features, :n_features] + per_step_gram
        return np.concatenate(
            [gram, np.where(present, labels, 0).T @ features, joint], axis=None
        )

    sums = sum_statistics(
        examples.select("features", "labels"), compute_moments, (sum(sizes),)
    )
    gram, xty, joint = map(np.reshape, np.split(sums, np.cumsum(sizes)[:-1]), shapes)
    weights = np.linalg.solve(gram + _WEIGHT_PRIOR * np.eye(n_features), xty)[..., 0].T
    residual_coefs = np.vstack([-weights, np.eye(steps)])
    scatter = residual_coefs.T @ joint @ residual_coefs + _COVARIANCE_PRIOR * np.eye(
        steps
    )
    n_complete = joint[0, 0]
    return weights, scatter / (n_complete + _COVARIANCE_PRIOR)


def _residuals_by_category(
    examples: DataFrame, weights: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Aggregate the count, squared error and standardised residual power sums by category."""
    std = np.sqrt(np.diag(covariance))
    stat_cols = ["n", "loss", "first", "second", "fourth"]

    def compute_residual_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 16 * _WINDOWS_PER_SLICE):
            residuals = (
                to_numpy(batch["labels"]) - to_numpy(batch["features"]) @ weights
            )
            z_scores = _quantize(residuals / std)
            terms = [
                ~np.isnan(residuals),
                _quantize(residuals) ** 2,
                z_scores,
                z_scores**2,
            ]
            terms.append(_quantize(terms[-1] ** 2))
            sums = [np.nansum(term, axis=1, dtype=float) for term in terms]
            yield pa.record_batch([batch["category"], *sums], ["category", *stat_cols])

    schema = "category bigint, " + ", ".join(f"{name} double" for name in stat_cols)
    by_category = examples.mapInArrow(compute_residual_stats, schema).groupBy(
        "category"
    )
    return by_category.agg(*[F.sum(name).alias(name) for name in stat_cols])
