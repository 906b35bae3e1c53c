"""Streaming jobs for the daily feed, whose messages can be duplicated, out of order or weeks late.

No watermark is set, so corrections are applied however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.arrays import observed_mask, zero_filled
from stationcast.functions.calendar import season
from stationcast.operators.cleaning import (
    get_valid_reports,
    rejection_reason,
    parse_reports,
)
from stationcast.operators.daily_calendar import STATION_DAY
from stationcast.operators.deduplication import deduplicate_stream
from stationcast.operators.updates import UPDATE_ORDER, get_latest_updates
from stationcast.settings import ELEMENTS, WindowSpec
from stationcast.sources.keyed_table import KeyedTable, hash_partitioning
from stationcast.streaming.writers import start, start_foreach_batch

_CLEAN = "clean"
_MESSAGE_SCHEMA = """
    update_id bigint, issued_at timestamp_ntz, station string, obs_date date,
    prcp double, tmax double, tmin double, tavg double, temp_range double, season int,
    as_sent struct<obs_date: string, prcp: string, tmax: string, tmin: string, tavg: string>,
    outcome string
"""


def clean_feed(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each message exactly once, for `clean_messages` or `read_rejected_messages` to read.

    Valid and rejected messages are partitions of one file sink, so they commit atomically.
    """
    validated = deduplicate_stream(raw, "update_id").withColumn(
        "outcome", rejection_reason()
    )
    raw_fields = when(isnotnull("outcome"), struct("obs_date", *ELEMENTS))
    messages = parse_reports(validated.withColumn("as_sent", raw_fields)).withColumns(
        {
            "temp_range": expr("tmax - tmin"),
            "season": season("obs_date"),
            "outcome": coalesce("outcome", lit(_CLEAN)),
        }
    )
    writer = messages.writeStream.format("parquet").partitionBy("outcome")
    return start(writer.option("path", f"{folder}/messages"), folder, interval)


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid, parsed messages written by `clean_feed`."""
    return (
        _read_messages(spark, folder)
        .filter(col("outcome") == _CLEAN)
        .drop("as_sent", "outcome")
    )


def read_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages lacking a station or valid date, with raw values and the rejection reason."""
    rejected = _read_messages(spark, folder).filter(col("outcome") != _CLEAN)
    reason = col("outcome").alias("reason")
    return rejected.select("update_id", "issued_at", "station", "as_sent.*", reason)


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MESSAGE_SCHEMA).parquet(f"{folder}/messages")


def context_windows(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of windows maintained by `track_context`, with their source `messages`."""
    schema = """
        station string, forecast_start date, past_values array<float>,
        past_observed_mask array<float>,
        messages array<struct<
            obs_date: date, issued_at: timestamp_ntz, update_id: bigint, value: float
        >>
    """
    return KeyedTable(
        spark,
        f"{folder}/windows",
        schema,
        ["station"],
        partition=hash_partitioning("station"),
    )


def track_context(
    raw: DataFrame,
    folder: str,
    target: str = "tmax",
    context: int = WindowSpec.context,
    interval: str | None = None,
) -> StreamingQuery:
    """Update `context_windows` with each station's latest forecast context window.

    Windows only move forward, so only the latest message for each day in the window is retained.
    A correction without a numeric value clears that day's value.
    """

    def process_batch(batch_df: DataFrame) -> None:
        table = context_windows(batch_df.sparkSession, folder)
        stations = batch_df.select("station").distinct()
        affected_windows = table.read(near=batch_df).join(
            stations, "station", "left_semi"
        )
        stored_messages = affected_windows.select("station", inline("messages"))
        table.upsert(
            _build_latest_windows(
                get_latest_updates(batch_df.unionByName(stored_messages)), context
            )
        )

    reports = get_valid_reports(raw.select(*STATION_DAY, *UPDATE_ORDER, target))
    messages = reports.selectExpr(
        *STATION_DAY, *UPDATE_ORDER, f"float({target}) AS value"
    )
    return start_foreach_batch(messages, process_batch, folder, interval)


def _build_latest_windows(daily_df: DataFrame, context: int) -> DataFrame:
    forecast_start = date_add(F.max("obs_date").over(Window.partitionBy("station")), 1)
    past_values_sql = f"""transform(
        sequence(forecast_start - {context}, forecast_start - 1),
        day -> get(messages, int(array_position(dates, day)) - 1).value
    )"""
    return (
        daily_df.withColumn("forecast_start", forecast_start)
        .filter(f"obs_date >= forecast_start - {context}")
        .groupBy("station", "forecast_start")
        .agg(collect_list(struct("obs_date", *UPDATE_ORDER, "value")).alias("messages"))
        .withColumn("dates", col("messages.obs_date"))
        .withColumn("past", expr(past_values_sql))
        .select(
            "station",
            "forecast_start",
            zero_filled("past").alias("past_values"),
            observed_mask("past").alias("past_observed_mask"),
            "messages",
        )
    )


def feed_audit(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of counts per issue date maintained by `audit_feed`."""
    schema = """
        issue_date date, messages bigint, rejected bigint, stations bigint,
        missing_target bigint, stations_with_missing bigint, backdated bigint
    """
    return KeyedTable(spark, f"{folder}/audit", schema, ["issue_date"])


def get_station_audit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the per-station audit table; rows flagged `rejected` count the rejected messages."""
    schema = """
        issue_date date, rejected boolean, station string,
        messages bigint, missing_target bigint, backdated bigint
    """
    keys = ["issue_date", "rejected", "station"]
    month_partition = "nvl(100 * year(issue_date) + month(issue_date), 0)"
    return KeyedTable(
        spark, f"{folder}/stations", schema, keys, partition=month_partition
    )


def audit_feed(
    raw: DataFrame, folder: str, target: str = "tmax", interval: str | None = None
) -> StreamingQuery:
    """Update `feed_audit` with counts of rejected, missing-target and backdated messages.

    Aggregating by issue date and station gives exact distinct station counts without storing all
    of a date's stations under one state key. Each batch recomputes totals for the affected dates.
    """

    def process_batch(batch_df: DataFrame) -> None:
        station_audit = get_station_audit_table(batch_df.sparkSession, folder)
        upserted = station_audit.upsert(batch_df)
        # There are few enough distinct dates to collect for an IN filter.
        (issue_dates,) = upserted.agg(collect_set("issue_date")).first()
        affected_counts = station_audit.read(near=upserted).filter(
            col("issue_date").isin(issue_dates)
        )
        feed_audit(batch_df.sparkSession, folder).upsert(
            _aggregate_day_totals(affected_counts)
        )

    projected = raw.select(*UPDATE_ORDER, *STATION_DAY, target)
    is_rejected = "station IS NULL OR obs_date IS NULL"
    counts = (
        parse_reports(deduplicate_stream(projected, "update_id"))
        .groupBy(
            expr("date(issued_at)").alias("issue_date"),
            expr(is_rejected).alias("rejected"),
            expr(f"if({is_rejected}, '', station)").alias("station"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(isnull(target)).alias("missing_target"),
            expr("count_if(datediff(date(issued_at), obs_date) > 1)").alias(
                "backdated"
            ),
        )
    )
    return start_foreach_batch(counts, process_batch, folder, interval)


def _aggregate_day_totals(station_counts: DataFrame) -> DataFrame:
    aggregations = {
        "messages": "sum(messages)",
        "rejected": "sum(if(rejected, messages, 0))",
        "stations": "count_if(NOT rejected)",
        "missing_target": "sum(if(rejected, 0, missing_target))",
        "stations_with_missing": "count_if(NOT rejected AND missing_target > 0)",
        "backdated": "sum(if(rejected, 0, backdated))",
    }
    by_date = station_counts.groupBy("issue_date")
    return by_date.agg(*[expr(sql).alias(name) for name, sql in aggregations.items()])
