"""Incremental scoring of sample paths as a forecasting run produces them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions import errors
from stationcast.operators.lookup import LookupTable
from stationcast.operators.sample_paths import (
    deduplicate_paths,
    summarize_paths,
    filter_valid_paths,
)
from stationcast.operators.scoring import select_holdouts
from stationcast.schemas import FORECAST_PATHS
from stationcast.settings import HORIZON
from stationcast.sources.keyed_table import KeyedTable, hash_partitioning
from stationcast.streaming.writers import start_foreach_batch

_ITEM_PARTITIONING = hash_partitioning("item_id")
# Compact often, because every batch that writes to a bucket of paths also reads it.
_DELIVERIES_PER_BUCKET = 4


def running_scores(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of per-item scores maintained by `score_arriving_paths`."""
    schema = "item_id string, n_paths bigint, mae double, smape double"
    return KeyedTable(
        spark, f"{folder}/scores", schema, ["item_id"], partition=_ITEM_PARTITIONING
    )


def get_delivered_paths_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of valid sample paths received by `score_arriving_paths`."""
    return KeyedTable(
        spark,
        f"{folder}/paths",
        FORECAST_PATHS,
        ["item_id", "sample_id"],
        partition=_ITEM_PARTITIONING,
        max_changes=_DELIVERIES_PER_BUCKET,
    )


def score_arriving_paths(
    paths: DataFrame,
    series: DataFrame,
    folder: str,
    horizon: int = HORIZON,
    interval: str | None = None,
) -> StreamingQuery:
    """Update `running_scores` by scoring the median of the sample paths received so far.

    An exact median needs all of an item's paths, so they are stored in Parquet rather than in the
    state store. Each batch rescores only the affected items and reads only their buckets of the
    path and ground truth tables.
    """
    spark = series.sparkSession
    schema = "item_id string, truth array<float>"
    truth_table = KeyedTable(
        spark, f"{folder}/truth", schema, ["item_id"], partition=_ITEM_PARTITIONING
    )
    truth_table.replace(select_holdouts(series, horizon).select("item_id", "truth"))
    paths_table = get_delivered_paths_table(spark, folder)

    def process_batch(batch_df: DataFrame) -> None:
        upserted = paths_table.upsert(deduplicate_paths(batch_df))
        items = LookupTable(upserted.select("item_id").distinct(), ["item_id"])
        affected_paths = items.join(
            paths_table.read(near=items.table, merged=False), "left_semi"
        )
        forecasts = summarize_paths(affected_paths, horizon).join(
            truth_table.read(items.table), "item_id"
        )
        running_scores(spark, folder).upsert(
            forecasts.select(
                "item_id",
                "n_paths",
                errors.mae("median", "truth").alias("mae"),
                errors.smape("median", "truth").alias("smape"),
            )
        )

    return start_foreach_batch(
        filter_valid_paths(paths, horizon), process_batch, folder, interval
    )
