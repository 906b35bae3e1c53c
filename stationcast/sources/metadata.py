"""Read and write the `key=value` metadata files stored alongside datasets and models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources.text_files import read_whole_files
from stationcast.storage import files

FILE_NAME = "metadata.txt"
DEFAULT_TARGET = "TMAX"

_KEYS = ("target_column", "freq", "prediction_length", "lags_sequence")
_INT_PATTERN = r"\d{1,9}+"
_INT_LIST_PATTERN = rf"\[ *+(?:{_INT_PATTERN} *+(?:, *+{_INT_PATTERN} *+)*+)?+\]"


@dataclass(frozen=True)
class RunMetadata:
    """Typed settings from one metadata file. None indicates a missing or unparseable value."""

    target_column: str
    freq: str | None
    prediction_length: int | None
    lags_sequence: list[int] | None
    usable: bool


def parse_metadata(files_df: DataFrame) -> DataFrame:
    """Replace the `body` column with the typed settings parsed from it.

    Duplicate keys take the last value and unknown keys are ignored. The frequency `1D` is
    normalized to `D`. A run is `usable` if it is daily and has a positive prediction length.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    trim_expr = r"regexp_replace(line, r'(?U)\A\s++|(?<!\s)\s++\z', '')"
    value_exprs = [
        f"substr(try_element_at(filter(lines, line -> startswith(line, '{key}=')), -1),"
        f" {len(key) + 2}) AS {key}"
        for key in _KEYS
    ]
    return (
        files_df.selectExpr(
            *passthrough_cols,
            rf"transform(split(body, '\n'), line -> {trim_expr}) AS lines",
        )
        .selectExpr(*passthrough_cols, *value_exprs)
        .selectExpr(
            *passthrough_cols,
            f"coalesce(target_column, '{DEFAULT_TARGET}') AS target_column",
            "if(freq = '1D', 'D', freq) AS freq",
            rf"""CASE WHEN prediction_length RLIKE r'\A{_INT_PATTERN}\z'
                 THEN int(prediction_length) END AS prediction_length""",
            rf"""CASE WHEN lags_sequence RLIKE r'\A{_INT_LIST_PATTERN}\z'
                 THEN CAST(regexp_extract_all(lags_sequence, r'\d+', 0) AS array<int>)
                 END AS lags_sequence""",
        )
        .selectExpr(
            "*", "coalesce(freq = 'D' AND prediction_length > 0, false) AS usable"
        )
    )


def read_metadata_folder(
    spark: SparkSession, folder: str, pattern: str = FILE_NAME
) -> DataFrame:
    """Recursively read and parse all metadata files under a folder."""
    return parse_metadata(read_whole_files(spark, folder, pattern))


def read_metadata(spark: SparkSession, folder: str) -> RunMetadata:
    """Read and parse a single folder's metadata file."""
    body = files.read_bytes(spark, f"{folder}/{FILE_NAME}").decode()
    file_df = spark.sql(
        "SELECT body FROM VALUES (:body) AS file(body)", args={"body": body}
    )
    return RunMetadata(**parse_metadata(file_df).first().asDict())


def write_metadata(spark: SparkSession, folder: str, **settings: object) -> None:
    """Write the settings to the folder's metadata file."""
    text = "".join(f"{key}={value}\n" for key, value in settings.items())
    files.write_bytes(spark, f"{folder}/{FILE_NAME}", text.encode())
