"""Tests for the CLI commands, run in the test Spark session against embedded Derby."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_tables import TIMES, TIMES_HEADER, monthly_file_path
from tests.support import assert_rows_equal, write_files
from tripdock.cli import main
from tripdock.schema import DROPOFF, PICKUP

JANUARY = monthly_file_path("a", "2021-01")
FEBRUARY = monthly_file_path("a", "2021-02")


@pytest.fixture
def trips(tmp_path):
    return write_files(
        tmp_path / "trips",
        {JANUARY: [TIMES_HEADER, TIMES], FEBRUARY: [TIMES_HEADER, TIMES, TIMES]},
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args: str):
        output_path = str(tmp_path_factory.mktemp("command") / "output")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_month_commands(run, jdbc, trips, tmp_path):
    zones_path = (
        write_files(tmp_path, {"zones.csv": ["LocationID", "1"]}) + "/zones.csv"
    )
    february_args = [
        "--trips",
        trips,
        "--jdbc-url",
        jdbc.settings.url,
        "--month",
        "2",
        "--chunksize",
        "1",
    ]
    assert_rows_equal(
        run("ingest", *february_args, "--zones", zones_path),
        [("yellow_taxi_data", 2, 20, 32), ("taxi_zones", 1, 1, 0)],
    )
    assert_rows_equal(run("resume", *february_args), [(FEBRUARY, 2, 0, "sound")])
    assert run("explore", *february_args, "--target-table", "rehearsal").count() == 2


def test_history_commands(run, jdbc, trips, tmp_path):
    target_args = ["--jdbc-url", jdbc.settings.url]
    assert_rows_equal(
        run("backfill", "--trips", trips, "--period", "2021-01", *target_args),
        [(JANUARY, 1, 0, "sound")],
    )
    assert run("merge", "--trips", trips, *target_args).isEmpty()
    assert run("repair", *target_args).isEmpty()
    summary_df = run(
        "stream",
        trips,
        "--target-table",
        "live",
        "--checkpoint",
        str(tmp_path / "progress"),
        *target_args,
    )
    assert_rows_equal(summary_df, [("live", 3, 20, 48)])


def test_quarantine_commands(run, jdbc, tmp_path):
    trips_dir = write_files(
        tmp_path, {JANUARY: [f"start,{DROPOFF}", "05.01.2021 10:00,unknown"]}
    )
    target_args = ["--jdbc-url", jdbc.settings.url, "--target-table", "trips"]
    assert_rows_equal(
        run("quarantine", "--trips", trips_dir, *target_args).select("reason"),
        [("bad_header",)],
    )
    parsing_args = [
        "--alias",
        "start",
        PICKUP,
        "--time-format",
        "dd.MM.yyyy HH:mm",
        "--missing",
        "unknown",
    ]
    assert_rows_equal(
        run("release", *parsing_args, *target_args).select(PICKUP, DROPOFF),
        [(datetime(2021, 1, 5, 10), None)],
    )


def test_file_commands(run, trips, odd_dir, tmp_path):
    assert_rows_equal(
        run("validate", trips).select("file_path", "verdict"),
        [(JANUARY, "sound"), (FEBRUARY, "sound")],
    )
    assert_rows_equal(run("texts", trips).select("name", "is_file"), [("a", False)])
    with_month_df = run(
        "stamp", "3", f"{odd_dir}/daily_rides.parquet", str(tmp_path / "stamped")
    )
    assert_rows_equal(with_month_df.select("month").distinct(), [(3,)])


def test_query_prints_result_by_default(spark, odd_dir, capsys):
    main(["query", "distance_band_summary", odd_dir])
    assert "tipped_trips" in capsys.readouterr().out


def test_output_does_not_overwrite_existing_folder(spark, trips):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["texts", trips, "--output", trips])
    assert Path(trips, JANUARY).is_file()


def test_target_database_is_required(trips):
    with pytest.raises(SystemExit):
        main(["backfill", "--trips", trips])
