"""Model persistence: fitted parameters, configuration and metadata."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from stationcast.models.regression import RegressionForecaster
from stationcast.settings import WindowSpec
from stationcast.sources.metadata import read_metadata, write_metadata
from stationcast.sources.versions import get_current_version
from stationcast.storage import files


def write_configuration(
    spark: SparkSession,
    version_dir: str,
    family: str,
    spec: WindowSpec,
    target_col: str,
) -> None:
    """Write the model configuration and metadata to an uncommitted version directory."""
    files.write_json(
        spark, f"{version_dir}/config/config.json", {"family": family, **asdict(spec)}
    )
    write_metadata(
        spark,
        f"{version_dir}/config",
        freq="1D",
        prediction_length=spec.horizon,
        target_column=target_col,
        lags_sequence=list(spec.lags),
    )


def write_model(
    spark: SparkSession, version_dir: str, model: RegressionForecaster, target_col: str
) -> None:
    """Write a forecaster and its configuration to an uncommitted version directory."""
    model.write(spark, f"{version_dir}/model")
    write_configuration(spark, version_dir, model.family, model.spec, target_col)


def load_model(spark: SparkSession, folder: str) -> RegressionForecaster:
    """Load the current forecaster. Metadata must specify a daily frequency and matching horizon."""
    version_dir = get_current_version(spark, folder)
    metadata = read_metadata(spark, f"{version_dir}/config")
    if not metadata.usable:
        raise ValueError(
            f"the metadata in {version_dir} must give a daily freq and a prediction_length,"
            f" but gives {metadata.freq} and {metadata.prediction_length}"
        )
    config = files.read_json(spark, f"{version_dir}/config/config.json")
    family = config.pop("family")
    if family != RegressionForecaster.family:
        raise ValueError(
            f"{version_dir} holds a model of the family {family!r}, not a forecaster"
        )
    spec = WindowSpec(**config)
    if spec.horizon != metadata.prediction_length:
        raise ValueError(
            f"the model in {version_dir} was fitted for {spec.horizon} days,"
            f" but its metadata gives a prediction_length of {metadata.prediction_length}"
        )
    return RegressionForecaster.read(spark, f"{version_dir}/model", spec)
