"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stationcast import schemas
from stationcast.operators.audit import preview_records, summarize_splits
from stationcast.plans import refresh
from stationcast.plans.audit import audit_dataset, check_dataset
from stationcast.plans.backtest import backtest
from stationcast.plans.checked_dataset import prepare_and_check
from stationcast.plans.end_to_end import run_pipeline
from stationcast.plans.forecast import publish_forecast, verify_forecast
from stationcast.plans.forecast_report import publish_report
from stationcast.plans.prepare import prepare_from_files
from stationcast.plans.train import get_window_spec, train
from stationcast.queries.catalog import QUERIES
from stationcast.session import build_session
from stationcast.settings import (
    ELEMENTS,
    HORIZON,
    MIN_HISTORY_DAYS,
    NUM_SAMPLE_PATHS,
    PreparationRules,
)
from stationcast.sources.dataset import load_dataset_metadata, load_dataset, load_split
from stationcast.sources.station_csv import CSV_PATTERN
from stationcast.sources.tables import read_daily_rows
from stationcast.sources.versions import publish_table, list_superseded_versions
from stationcast.streaming import archive, feed, forecasts
from stationcast.streaming.sources import read_parquet_stream
from stationcast.streaming.writers import EXPIRE_SETTING

# Streaming jobs whose only source is a Parquet directory, each paired with its input schema.
_PARQUET_STREAMS = {
    "readiness": (archive.track_readiness, schemas.OBSERVATIONS),
    "clean-feed": (feed.clean_feed, schemas.DAILY_UPDATES),
    "context": (feed.track_context, schemas.DAILY_UPDATES),
    "audit-feed": (feed.audit_feed, schemas.DAILY_UPDATES),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    args.job(build_session(), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets `job` to its handler function."""
    parser = ArgumentParser(
        "stationcast", description="Daily weather-station series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable, *dir_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    for name, job in (
        ("prepare", _prepare),
        ("prepare-all", _prepare_all),
        ("run", _run),
    ):
        command = add_command(name, job, "input", "output")
        command.add_argument(
            "--target", type=str.lower, choices=ELEMENTS, default="tmax"
        )
        command.add_argument(
            "--horizon", type=int, default=HORIZON, help="days to forecast"
        )
        command.add_argument(
            "--min-history", type=int, default=MIN_HISTORY_DAYS, help="days needed"
        )
        command.add_argument(
            "--legacy", action="store_true", help="apply the legacy rules"
        )
        command.add_argument(
            "--pattern", default=CSV_PATTERN, help="which file names to read"
        )

    add_command("describe", _describe, "dataset")
    add_command("audit", _audit, "dataset", "output")
    add_command("check", _check, "dataset", "output")
    add_command("train", _train, "dataset", "model")
    command = add_command("backtest", _backtest, "model", "dataset", "output")
    command.add_argument(
        "--paths", type=int, default=NUM_SAMPLE_PATHS, help="paths per series"
    )
    add_command("score", _score, "paths", "dataset", "output")
    add_command("forecast", _forecast, "dataset", "model", "output")
    add_command("verify", _verify, "forecast", "feed", "output")
    add_command("list-replaced", _list_stale_versions, "output")

    add_command("store-archive", _store_archive, "archive", "store")
    add_command("merge-feed", _merge_feed, "feed", "store")

    watch_files = add_command("watch-files", _watch_files, "landing", "output")
    watch_paths = add_command(
        "watch-paths", _watch_paths, "landing", "dataset", "output"
    )
    watch = add_command("watch", _watch, "landing", "output")
    watch.add_argument("--stream", choices=_PARQUET_STREAMS, required=True)
    for command in (watch_files, watch_paths, watch):
        command.add_argument("--interval", help="keep watching, e.g. every '5 minutes'")
        command.add_argument(
            "--expire", action="store_true", help="remove own replaced versions"
        )

    add_command("queries", _list_queries)
    command = add_command("query", _query, "tables")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries job"
    )
    command.add_argument("--output", help="a folder to store all rows in")
    return parser


def _build_preparation_rules(args: Namespace) -> PreparationRules:
    return PreparationRules(args.target, args.horizon, args.min_history, args.legacy)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build a dataset of gap-free daily series from station CSV files."""
    prepare_from_files(
        spark, args.input, args.output, _build_preparation_rules(args), args.pattern
    )


def _prepare_all(spark: SparkSession, args: Namespace) -> None:
    """Build the daily table and the dataset from station CSV files, and check what was stored."""
    prepare_and_check(
        spark, args.input, args.output, _build_preparation_rules(args), args.pattern
    ).show()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Prepare, audit, train and backtest, going on from the last finished stage."""
    run_pipeline(
        spark, args.input, args.output, _build_preparation_rules(args), args.pattern
    )


def _describe(spark: SparkSession, args: Namespace) -> None:
    """Show the size of each split of a dataset, and its first item's records."""
    series = load_dataset(spark, args.dataset)
    summarize_splits(
        series, get_window_spec(load_dataset_metadata(spark, args.dataset))
    ).show()
    preview_records(series).show(truncate=40)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the missing values of a dataset and list the series that have any."""
    audit_dataset(spark, args.dataset, args.output).show()


def _check(spark: SparkSession, args: Namespace) -> None:
    """Store a dataset's split overview, and check its nesting and its records."""
    check_dataset(spark, args.dataset, args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the regression forecaster."""
    train(spark, args.dataset, args.model)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Score a saved model on the last days of every test series."""
    backtest(spark, args.model, args.dataset, args.output, args.paths)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Store scores, mean scores and a chart table for Parquet paths from any forecaster."""
    publish_report(spark, args.dataset, args.paths, args.output)


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Refit on all known days and publish the forecast for the days after them."""
    series = load_split(spark, args.dataset, "test")
    metadata = load_dataset_metadata(spark, args.dataset)
    publish_forecast(
        series,
        args.model,
        args.output,
        get_window_spec(metadata),
        metadata.target_column,
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Compare a published forecast with the values that a Parquet feed reports."""
    updates = read_daily_rows(spark, args.feed, schemas.DAILY_UPDATES)
    verify_forecast(updates, args.forecast, args.output)


def _list_stale_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the versions in a folder that its output no longer needs, and that may be removed."""
    for version in list_superseded_versions(spark, args.output):
        print(version)


def _store_archive(spark: SparkSession, args: Namespace) -> None:
    """Start stored station-days and series from a Parquet archive of raw reports."""
    observations = read_daily_rows(spark, args.archive, schemas.OBSERVATIONS)
    refresh.store_archive(observations, args.store)
    refresh.initialize_series_table(observations, args.store)


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Bring stored station-days and series up to date with a Parquet feed."""
    updates = read_daily_rows(spark, args.feed, schemas.DAILY_UPDATES)
    refresh.merge_updates(updates, args.store)
    refresh.refresh_series(updates, args.store)


def _watch_files(spark: SparkSession, args: Namespace) -> None:
    """Keep clean station-days current as station CSV files arrive."""
    spark.conf.set(EXPIRE_SETTING, args.expire)
    query = archive.ingest_station_files(
        spark, args.landing, args.output, interval=args.interval
    )
    query.awaitTermination()


def _watch_paths(spark: SparkSession, args: Namespace) -> None:
    """Keep the test series' scores current as sample paths arrive."""
    spark.conf.set(EXPIRE_SETTING, args.expire)
    paths = read_parquet_stream(spark, args.landing, schemas.FORECAST_PATHS)
    series = load_split(spark, args.dataset, "test")
    horizon = get_window_spec(load_dataset_metadata(spark, args.dataset)).horizon
    query = forecasts.score_arriving_paths(
        paths, series, args.output, horizon, args.interval
    )
    query.awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over arriving Parquet files of reports or feed messages."""
    spark.conf.set(EXPIRE_SETTING, args.expire)
    start_query, schema = _PARQUET_STREAMS[args.stream]
    stream = read_parquet_stream(spark, args.landing, schema)
    start_query(stream, args.output, interval=args.interval).awaitTermination()


def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries and what each returns."""
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables and show its first rows."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result = publish_table(result, args.output)
    result.show()
