"""Training checkpoints, saved after every epoch so that an interrupted run can resume."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from stationcast.models.optimizer import OptimizerState
from stationcast.sources.versions import find_current_version, new_version
from stationcast.storage import files

log = logging.getLogger(__name__)

# Tolerance for floating-point differences due to summation order, relative to the largest sum.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CheckpointStore:
    """A folder of epoch checkpoints, tied to the settings in `run` and to the training data.
    The data is identified by its `moments`, the sufficient statistics used for training.
    """

    spark: SparkSession
    folder: str
    run: str
    moments: np.ndarray

    def resume(
        self, initial_weights: np.ndarray, epochs: int
    ) -> tuple[OptimizerState, list]:
        """Load the optimiser state and per-epoch history from the latest checkpoint, if any.

        Training restarts from scratch if the data has changed or the checkpoint is past `epochs`.
        """
        version = find_current_version(self.spark, self.folder)
        if version is None:
            return OptimizerState.starting_at(initial_weights), []
        saved = files.read_json(self.spark, f"{version}/progress.json")
        if saved["run"] != self.run:
            raise ValueError(
                f"{self.folder} holds the progress of another run: {saved['run']}"
            )
        diff = np.abs(
            files.read_array(self.spark, f"{version}/moments.npy") - self.moments
        ).max()
        if (
            diff > _ROUNDING_TOLERANCE * np.abs(self.moments).max()
            or saved["steps"] > epochs
        ):
            log.info("%s belongs to other data or a longer run; starting anew", version)
            return OptimizerState.starting_at(initial_weights), []
        vectors = files.read_array(self.spark, f"{version}/state.npy")
        return OptimizerState(*vectors, saved["steps"]), saved["history"]

    def store(self, state: OptimizerState, history: list) -> None:
        """Save a checkpoint for the last epoch in `history`."""
        with new_version(self.spark, self.folder) as version:
            files.write_array(self.spark, f"{version}/state.npy", state.vectors)
            files.write_array(self.spark, f"{version}/moments.npy", self.moments)
            metadata = {"run": self.run, "steps": state.steps, "history": history}
            files.write_json(self.spark, f"{version}/progress.json", metadata)
