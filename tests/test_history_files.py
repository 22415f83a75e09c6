"""Tests for jobs that read and write files. The files and their data errors are synthetic."""

from pathlib import Path

import pytest

from spotcast.plans import audits, hourly_series
from tests.support import HOUR, parse_instant, write_input_tables, collect_rows

START = parse_instant("2025-01-01 00:00")
WEATHER_HEADER = "Year,Month,Day,Time [UTC],Wind speed [m/s],Average temperature [°C]"
PRICE_HEADER = "MapCode\tDateTime(UTC)\tPrice[Currency/MWh]"


def write_lines(path: Path, *lines: str) -> None:
    """Write a UTF-8 text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@pytest.fixture
def raw_dir(tmp_path):
    """Write 200 hours of raw data for one zone, with a few gaps. Prices equal the hour index."""
    root = tmp_path / "raw"
    hours = {n: START + n * HOUR for n in range(200)}
    for feed in ("nuclear", "wind", "consumption", "solar"):
        lines = [f"{ts.isoformat()};;{10 * n}" for n, ts in hours.items() if n >= 2]
        write_lines(
            root / f"grid/zone=FI/feed={feed}/a.csv",
            f"startTime;endTime;{feed}",
            *lines,
        )
    for station, missing_hour in (("helsinki", 5), ("pori", None)):
        lines = [
            f"{ts:%Y,%m,%d,%H:%M},{n},-" for n, ts in hours.items() if n != missing_hour
        ]
        lines += ["2025,1,1,00:30,2,-7.5", "2025,2,30,00:00,1,1"]
        write_lines(
            root / f"weather/zone=FI/station={station}/a.csv", WEATHER_HEADER, *lines
        )
    lines = [f"FI\t{ts:%F %T}\t{n}" for n, ts in hours.items() if n not in (3, 199)]
    write_lines(root / "prices/2025_01.csv", PRICE_HEADER, *lines)
    return str(root)


def test_rerun_overwrites_quarantine_table(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for text in ("first", "second"):
        line = (1, "a.csv", "FI", text, "PT60M", 2.5)
        backup_line = (2, "a.csv.bak", "FI", text, "PT60M", 2.5)
        input_dir = write_input_tables(tmp_path / text, price_lines=[line, backup_line])
        audits.validate_raw_files(spark, input_dir, output_dir)
    columns = (
        "line_id file_name map_code datetime_utc resolution_code price verdict".split()
    )
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select(columns)
    ) == [(*line, "bad_time")]


def test_snapshot_round_trip_preserves_zones_timestamps_and_precision(spark, tmp_path):
    zones = [
        "FI",
        " fi ",
        "",
        '"',
        'a,"b"\\',
        "#x",
        "two\nlines",
        "two\r\nlines",
        "\tÅ ⚡",
        "null",
    ]
    timestamps = [
        parse_instant("2024-10-27 00:00"),
        parse_instant("2024-10-27 01:00"),
        parse_instant("2024-10-27 01:00:00.000001"),
    ]
    finite_values = (0.1 + 0.2, 5e-324, -1.7976931348623157e308, 0.0, 1 / 3, 1e22)
    nullified_values = (None, float("nan"), float("inf"))
    rows = [
        (zone, ts, *finite_values, *nullified_values)
        for zone in zones
        for ts in timestamps
    ]
    actual_df = hourly_series.snapshot_round_trip(
        spark, write_input_tables(tmp_path, hourly_snapshots=rows)
    )
    expected = [
        (zone, ts, *finite_values, None, None, None)
        for zone in zones
        for ts in timestamps
    ]
    assert sorted(collect_rows(actual_df.drop("ts_text"))) == sorted(expected)
