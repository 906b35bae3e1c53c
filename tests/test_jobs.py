"""Tests for batch job side outputs and recovery from interrupted runs."""

import datetime as dt
import math
import random
import shutil
from pathlib import Path

import pytest

from stationcast import schemas
from stationcast.cli import build_parser
from stationcast.plans import (
    audit,
    backtest,
    daily_tables,
    end_to_end,
    prepare,
    refresh,
)
from stationcast.plans.forecast import FORECAST_DAYS_DIR
from stationcast.plans.reports import read_report
from stationcast.queries import (
    archive_sql,
    datasets_sql,
    inputs_sql,
    preparation,
    preparation_sql,
)
from stationcast.queries.inputs import create_dataset_folder
from stationcast.settings import PreparationRules
from stationcast.sources.dataset import load_dataset
from stationcast.sources.tables import read_table, create_local_dataframe
from stationcast.sources.versions import (
    get_current_version,
    find_current_version,
    read_published,
)
from stationcast.streaming import archive, feed, forecasts
from tests.awkward_tables import INVALID_DATES, format_csv, generate_station_reports
from tests.helpers import assert_same_table, day, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory) -> str:
    """Write synthetic CSVs with two eligible stations, one ineligible and two invalid rows."""
    folder = tmp_path_factory.mktemp("csv")
    rng = random.Random(1)
    for station, n_days in {"B": 500, "A": 400, "SHORT": 100}.items():
        reports = generate_station_reports(station, map(day, range(n_days)), rng)
        header = ["STATION", "DATE", *rng.sample(["TMAX", "TMIN", "LATITUDE"], 3)]
        (folder / f"{station}.csv").write_text(format_csv(reports, header))
    (folder / "bad.csv").write_text("STATION,DATE,TMAX\n,2020-01-01,5\nA,yesterday,5\n")
    return str(folder)


def run_command(spark, *argv):
    args = build_parser().parse_args([str(arg) for arg in argv])
    args.job(spark, args)


def test_preparation_stores_dataset_metadata_and_rejections(
    spark, csv_folder, tmp_path
):
    output_dir = str(tmp_path)
    report = prepare.prepare_from_files(
        spark, csv_folder, output_dir, PreparationRules("tmin", 14)
    )

    lengths = load_dataset(spark, output_dir).selectExpr(
        "item_id", "size(target) AS n", "split"
    )
    assert collect_sorted_rows(lengths.filter("item_id = 'A'")) == [
        ("A", 372, "train"),
        ("A", 386, "validation"),
        ("A", 400, "test"),
    ]
    metadata = Path(get_current_version(spark, output_dir), "metadata.txt").read_text()
    assert metadata == "target_column=TMIN\nfreq=D\nprediction_length=14\n"
    rejected = read_published(spark, output_dir, prepare.REJECTED_STATIONS_DIR)
    assert collect_sorted_rows(rejected, "station", "status", "usable_days") == [
        ("SHORT", "short_history", 100)
    ]
    quarantined = read_published(spark, output_dir, prepare.QUARANTINE_DIR)
    assert collect_sorted_rows(quarantined, "file_path", "line", "reason") == [
        ("bad.csv", 1, "no_station"),
        ("bad.csv", 2, "bad_date"),
    ]
    assert report == read_report(spark, output_dir)
    assert (report["rows"]["raw"], report["rows"]["dense"]) == (1002, 900)
    assert report["series"] == {"train": 2, "validation": 2, "test": 2}


def test_run_with_no_eligible_stations_fails_and_keeps_prior_dataset(
    spark, csv_folder, tmp_path
):
    prepare.prepare_from_files(spark, csv_folder, str(tmp_path), pattern="A.csv")
    with pytest.raises(ValueError, match="no station qualifies"):
        prepare.prepare_from_files(
            spark, csv_folder, str(tmp_path), PreparationRules(horizon=250)
        )
    assert (
        collect_sorted_rows(load_dataset(spark, str(tmp_path)), "item_id")
        == [("A",)] * 3
    )
    rejected = spark.read.parquet(
        str(tmp_path / "v000002" / prepare.REJECTED_STATIONS_DIR)
    )
    assert ("B", "too_short_to_split") in collect_sorted_rows(
        rejected, "station", "status"
    )


def test_legacy_rules_reject_duplicate_dates(spark, awkward_dir, tmp_path):
    raw = read_table(spark, awkward_dir, "observations")
    prepare.prepare_from_reports(raw, str(tmp_path), PreparationRules(legacy=True))
    rejected = read_published(spark, str(tmp_path), prepare.REJECTED_STATIONS_DIR)
    reasons = dict(collect_sorted_rows(rejected, "station", "status"))
    assert (reasons["SHORT_RESENT"], reasons["SHORT"]) == (
        "duplicate_date",
        "short_history",
    )
    assert "EDGE" not in reasons


def test_daily_tables_record_quarantined_rows_and_rejected_stations(
    spark, awkward_dir, tmp_path
):
    raw = read_table(spark, awkward_dir, "observations")
    clean = daily_tables.write_clean_reports(raw, f"{tmp_path}/clean")
    quarantined = read_published(spark, f"{tmp_path}/clean", prepare.QUARANTINE_DIR)
    assert clean.count() + quarantined.count() == raw.count()
    assert {row.obs_date for row in quarantined.collect()} == {
        *INVALID_DATES,
        "unknown",
    }

    daily_tables.write_split_days(raw, f"{tmp_path}/splits")
    rejected = read_published(
        spark, f"{tmp_path}/splits", prepare.REJECTED_STATIONS_DIR
    )
    assert dict(collect_sorted_rows(rejected, "station", "calendar_days")) == {
        "EDGE ": 60,
        "FOUR_KNOTS": 31,
        "ONE_DAY": 1,
        "THREE_KNOTS": 9,
        "UNDATED": 0,
    }


def test_audit_lists_every_series_with_missing_values(spark, awkward_dir, tmp_path):
    audit.audit_dataset(spark, create_dataset_folder(spark, awkward_dir), str(tmp_path))
    details = read_published(spark, str(tmp_path), audit.DETAILS_DIR).toArrow()
    assert_same_table(details, run_sql(datasets_sql.MISSING_VALUE_DETAILS, awkward_dir))


def test_checked_dataset_summary_covers_every_station(spark, awkward_dir):
    expected_sql = f"""WITH {inputs_sql.CSV_DAYS_CTE},
        kept AS (SELECT station, count(*) AS n FROM days GROUP BY 1)
        SELECT station, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
               coalesce(n, 0)::INT AS kept_days, if(n >= 365, 'kept', 'short_history') AS status
        FROM csv_rows LEFT JOIN kept USING (station)
        WHERE station IS NOT NULL GROUP BY station, n"""
    summary = preparation.files_to_checked_dataset(spark, awkward_dir).toArrow()
    assert_same_table(summary.select(range(5)), run_sql(expected_sql, awkward_dir))

    dataset = run_sql(preparation_sql.PREPARE_DATASET, awkward_dir).to_pylist()
    series_by_station = {
        row["item_id"]: row for row in dataset if row["split"] == "test"
    }
    for row in summary.to_pylist():
        if row["status"] != "kept":
            assert list(row.values())[5:] == [None] * 9
            continue
        series = series_by_station[row["station"]]
        n_days, has_location = len(series["target"]), all(
            map(math.isfinite, series["feat_static_real"])
        )
        assert row["n_days"] == n_days
        assert row["mean_tmax"] == pytest.approx(sum(series["target"]) / n_days)
        end_dates = [
            series["start_ts"].date() + dt.timedelta(n_days - 1 - offset)
            for offset in (60, 30)
        ]
        assert [row["train_end"], row["validation_end"]] == end_dates and row[
            "is_sound"
        ]
        assert row["problems"] == ([] if has_location else ["bad_static_real"])


def make_feed_batches(spark, data_dir):
    """Split the feed into overlapping, out-of-order batches."""
    messages = read_table(spark, data_dir, "daily_updates")
    is_newer = messages.issued_at >= dt.datetime(2020, 2, 10)
    return [
        messages.filter(is_newer),
        messages.filter(~is_newer),
        messages.filter("update_id < 900"),
    ]


def test_merge_handles_out_of_order_and_duplicate_updates(spark, awkward_dir, tmp_path):
    refresh.store_archive(read_table(spark, awkward_dir, "observations"), str(tmp_path))
    for batch in make_feed_batches(spark, awkward_dir):
        refresh.merge_updates(batch, str(tmp_path))
    days = refresh.day_table(spark, str(tmp_path)).read().drop("issued_at")
    assert_same_table(
        days.toArrow(), run_sql(archive_sql.UPSERT_DAILY_UPDATES, awkward_dir)
    )
    quarantined = refresh.quarantined_updates_table(spark, str(tmp_path)).read()
    reasons = collect_sorted_rows(quarantined, "update_id", "reason")
    assert (5001, "no_station") in reasons and len(reasons) == len(set(reasons))


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    refresh.initialize_series_table(
        read_table(spark, awkward_dir, "observations"), str(tmp_path)
    )
    for batch in make_feed_batches(spark, awkward_dir):
        refresh.refresh_series(batch, str(tmp_path))
    series = refresh.series_table(spark, str(tmp_path)).read()
    rebuilt = run_sql(preparation_sql.REFRESH_UPDATED_SERIES, awkward_dir)
    assert_same_table(series.toArrow(), rebuilt)
    changes = read_published(spark, f"{tmp_path}/series", "changes")
    assert collect_sorted_rows(changes, "item_id") == [
        ("",),
        ("EDGE",),
        ("GAPS",),
        ("SHORT",),
    ]


def test_rerun_executes_only_incomplete_or_stale_stages(
    spark, csv_folder, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    csv_folder = shutil.copytree(csv_folder, f"{tmp_path}/downloads")
    run_dir = f"{tmp_path}/stopped"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("stationcast.plans.train.write_report", raise_interrupted)
        end_to_end.run_pipeline(spark, csv_folder, run_dir)
    assert find_current_version(spark, f"{run_dir}/model") is None

    resumed = end_to_end.run_pipeline(spark, csv_folder, run_dir)
    stages = ("dataset", "audit", "model", "backtest")
    assert [
        get_current_version(spark, f"{run_dir}/{stage}")[-1] for stage in stages
    ] == list("1121")
    uninterrupted = end_to_end.run_pipeline(spark, csv_folder, f"{tmp_path}/unbroken")
    assert collect_sorted_rows(resumed) == collect_sorted_rows(uninterrupted)

    short_horizon = end_to_end.run_pipeline(
        spark, csv_folder, run_dir, PreparationRules(horizon=7)
    )
    assert [
        get_current_version(spark, f"{run_dir}/{stage}")[-1] for stage in stages
    ] == list("2232")
    assert len(short_horizon.first().median_forecast) == 7

    new_station_csv = Path(csv_folder, "A.csv").read_text().replace('"A"', '"C"')
    Path(csv_folder, "C.csv").write_text(new_station_csv)
    extended = end_to_end.run_pipeline(
        spark, csv_folder, run_dir, PreparationRules(horizon=7)
    )
    assert collect_sorted_rows(extended, "item_id") == [("A",), ("B",), ("C",)]


def test_cli_builds_forecast_from_csv_files(spark, csv_folder, tmp_path, capsys):
    dataset_dir = tmp_path / "dataset"
    model_dir = tmp_path / "model"
    run_command(
        spark, "prepare", csv_folder, dataset_dir, "--target", "TMIN", "--horizon", 10
    )
    run_command(spark, "describe", dataset_dir)
    run_command(spark, "audit", dataset_dir, tmp_path / "audit")
    run_command(spark, "train", dataset_dir, model_dir)
    run_command(
        spark, "backtest", model_dir, dataset_dir, tmp_path / "scores", "--paths", 9
    )
    run_command(spark, "forecast", dataset_dir, model_dir, tmp_path / "forecast")

    assert "series_with_nans" in capsys.readouterr().out
    assert read_report(spark, f"{tmp_path}/scores")["series"] == 2
    assert (
        read_published(spark, f"{tmp_path}/scores", backtest.PLOT_TABLE_DIR).count()
        == 2 * 20
    )
    forecast = read_published(spark, f"{tmp_path}/forecast", FORECAST_DAYS_DIR).filter(
        "item_id = 'A'"
    )
    assert collect_sorted_rows(forecast, "forecast_date") == [
        (day(400 + step),) for step in range(10)
    ]
    assert (
        "target_column=TMIN" in (model_dir / "v000002/config/metadata.txt").read_text()
    )
    with pytest.raises(ValueError, match="has seen the days that test holds out"):
        run_command(spark, "backtest", model_dir, dataset_dir, tmp_path / "scores")

    issued_at = dt.datetime(2021, 3, 1)
    updates = [
        (n, issued_at, "A", str(day(400)), None, None, tmin)
        for n, tmin in enumerate("97x")
    ]
    create_local_dataframe(spark, updates, schemas.DAILY_UPDATES).write.parquet(
        f"{tmp_path}/feed"
    )
    run_command(
        spark, "verify", tmp_path / "forecast", tmp_path / "feed", tmp_path / "verified"
    )
    first_step = forecast.filter("h = 1").first()
    error = abs(first_step.median - 0.7)
    assert read_report(spark, f"{tmp_path}/verified")["steps"] == [
        {
            "h": 1,
            "n_verified": 1,
            "share_in_band": error <= first_step.std,
            "median_error": error,
        }
    ]


def test_cli_builds_daily_and_plot_tables_from_csv_files(spark, csv_folder, tmp_path):
    dataset_dir, checks_dir, report_dir = (
        f"{tmp_path}/{name}" for name in ("dataset", "again", "report")
    )
    paths = [("A", 0, [1.0] * 30), ("A", 1, [3.0] * 30)]
    create_local_dataframe(spark, paths, schemas.FORECAST_PATHS).write.parquet(
        f"{tmp_path}/paths"
    )
    run_command(spark, "prepare-all", csv_folder, tmp_path)
    run_command(spark, "check", dataset_dir, checks_dir)
    run_command(spark, "score", tmp_path / "paths", dataset_dir, report_dir)

    days = read_published(spark, dataset_dir, prepare.PROCESSED_DAYS_DIR)
    assert (days.count(), len(days.columns)) == (900, 16)
    train_ends = read_published(spark, checks_dir, audit.OVERVIEW_DIR).filter(
        "is_train_end"
    )
    assert collect_sorted_rows(train_ends, "item_id", "obs_date") == [
        ("A", day(339)),
        ("B", day(439)),
    ]
    assert read_report(spark, checks_dir)["problems"] == {"bad_static_real": 6}
    plot_table = read_published(spark, report_dir, backtest.PLOT_TABLE_DIR)
    assert collect_sorted_rows(
        plot_table.groupBy("item_id", "median", "lo", "hi").count()
    ) == [
        ("A", None, None, None, 30),
        ("A", 2, 1, 3, 30),
        ("B", None, None, None, 60),
    ]
    scores = dict(
        collect_sorted_rows(
            read_published(spark, report_dir, backtest.SCORES_DIR), "item_id", "mase"
        )
    )
    assert scores == {"A": read_report(spark, report_dir)["mean_mase"], "B": None}


def test_cli_runs_streaming_jobs(spark, csv_folder, tiny_dir, tmp_path):
    run_command(spark, "watch-files", csv_folder, tmp_path / "days")
    assert archive.clean_days_table(spark, f"{tmp_path}/days").read().count() == 1000

    read_table(spark, tiny_dir, "daily_updates").write.parquet(f"{tmp_path}/landing")
    run_command(
        spark,
        "watch",
        tmp_path / "landing",
        tmp_path / "feed",
        "--stream",
        "clean-feed",
    )
    assert not feed.clean_messages(spark, f"{tmp_path}/feed").isEmpty()


def test_cli_streaming_scores_match_batch_scores(spark, tiny_dir, tmp_path):
    dataset_dir = create_dataset_folder(spark, tiny_dir)
    paths_dir = f"{tmp_path}/paths"
    read_table(spark, tiny_dir, "forecast_paths").write.parquet(paths_dir)
    run_command(spark, "score", paths_dir, dataset_dir, tmp_path / "once")
    run_command(spark, "watch-paths", paths_dir, dataset_dir, tmp_path / "running")
    stream_scores = forecasts.running_scores(spark, f"{tmp_path}/running").read()
    batch_scores = read_published(spark, f"{tmp_path}/once", backtest.SCORES_DIR)
    assert collect_sorted_rows(stream_scores) == collect_sorted_rows(
        batch_scores.filter("n_paths > 0"), *stream_scores.columns
    )


def test_cli_merges_feed(spark, tiny_dir, tmp_path):
    run_command(spark, "store-archive", f"{tiny_dir}/observations.parquet", tmp_path)
    run_command(spark, "merge-feed", f"{tiny_dir}/daily_updates.parquet", tmp_path)
    series = refresh.series_table(spark, str(tmp_path)).read()
    assert_same_table(
        series.toArrow(), run_sql(preparation_sql.REFRESH_UPDATED_SERIES, tiny_dir)
    )


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    run_command(spark, "queries")
    assert "gap_runs" in capsys.readouterr().out
    run_command(spark, "query", tiny_dir, "dataset_summary", "--output", tmp_path)
    assert read_published(spark, str(tmp_path)).count() == 3
