"""Tests for streaming and incremental jobs with late-arriving data, restarts and failures.

The malformed payloads are synthetic test data.
"""

import json
import os
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from spotcast.plans.hourly_series_sql import TRAINING_FEATURES
from spotcast.sources.tables import SCHEMAS, read_hourly_series, create_local_dataframe
from spotcast.streaming import features, feeds, forecasts, upsert
from spotcast.streaming.upsert import Landing
from tests.support import (
    HOUR,
    as_pandas,
    assert_same_rows,
    parse_instant,
    write_input_tables,
    collect_rows,
    run_sql,
)

NOON = parse_instant("2025-10-20 12:00")
OLD, NEW, NEW_TWIN, UNKNOWN = 9, 1, 2, 5
RUNS = [(OLD, "FI", NOON - 24 * HOUR), (NEW, "FI", NOON), (NEW_TWIN, "FI", NOON)]


@pytest.fixture
def out(tmp_path):
    """Return the job's output directory."""
    return f"{tmp_path}/out"


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes each list of rows to a landing file, one per micro-batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_files(table, *batches):
        for rows in batches:
            write_input_tables(tmp_path / "written", **{table: rows})
            (tmp_path / f"written/{table}.parquet").rename(
                landing_dir / f"{uuid.uuid4()}.parquet"
            )
        return Landing(str(landing_dir), files_per_batch=1)

    return write_landing_files


@pytest.fixture
def runs(spark):
    """Return one older fetch run and two newer runs with the same timestamp."""
    return create_local_dataframe(spark, RUNS, SCHEMAS["fetch_runs"])


def make_grid_reading(ts, raw_value):
    """Build a ``grid_readings`` row."""
    return ("FI", "wind", ts.isoformat(), None, raw_value)


def test_late_readings_update_hourly_aggregate(spark, land, out):
    future_ts = NOON + 2000 * HOUR
    first_batch = [
        make_grid_reading(NOON, "10"),
        make_grid_reading(NOON, "10"),
        make_grid_reading(future_ts, "1"),
    ]
    feeds.stream_grid_hourly(
        spark,
        land("grid_readings", first_batch, [make_grid_reading(NOON + HOUR, "-")]),
        out,
    )
    result_df = feeds.stream_grid_hourly(
        spark, land("grid_readings", [make_grid_reading(NOON, "40")]), out
    )
    assert collect_rows(result_df, "ts") == [
        ("FI", "wind", NOON, 20, 3),
        ("FI", "wind", future_ts, 1, 1),
    ]


@pytest.mark.parametrize("step", ["replace_partitions", "replace_text"])
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, land, out, monkeypatch, step
):
    feeds.stream_grid_hourly(
        spark, land("grid_readings", [make_grid_reading(NOON, "10")]), out
    )
    source = land("grid_readings", [make_grid_reading(NOON, "30")])
    original_write = getattr(upsert, step)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upsert, step, write_then_fail)
        feeds.stream_grid_hourly(spark, source, out)
    assert collect_rows(feeds.stream_grid_hourly(spark, source, out)) == [
        ("FI", "wind", NOON, 20, 2)
    ]


def test_one_late_row_rewrites_one_small_partition_once(spark, land, out):
    readings = [make_grid_reading(NOON + n * 800 * HOUR, "1")[1:] for n in range(2)]
    rows = [
        (zone, *reading)
        for zone in ["FI", *map(str, range(39))]
        for reading in readings
    ]
    feeds.stream_grid_hourly(spark, land("grid_readings", rows), out)
    files_before = set(Path(out).rglob("*.parquet"))
    result_df = feeds.stream_grid_hourly(
        spark, land("grid_readings", [make_grid_reading(NOON, "3")]), out
    )
    [new_file] = set(Path(out).rglob("*.parquet")) ^ files_before
    assert spark.read.parquet(str(new_file)).count() <= 10
    assert sorted(row[3] for row in collect_rows(result_df)) == [1] * 79 + [2]


def test_keeps_latest_non_null_grid_value(spark, land, runs, out):
    def make_response_body(*values):
        timestamps = [(NOON + n * HOUR).isoformat() for n in range(len(values))]
        records = zip(timestamps, values, strict=True)
        return json.dumps(
            {"data": [{"startTime": ts, "value": value} for ts, value in records]}
        )

    invalid_responses = [
        (2, NEW, 245, 500, make_response_body(7)),
        (3, NEW, 245, 200, "{"),
    ]
    newer_batch = [(1, NEW, 245, 200, make_response_body(1, None)), *invalid_responses]
    older_batch = [
        (4, OLD, 245, 200, make_response_body(2, 3)),
        (5, UNKNOWN, 245, 200, make_response_body(9, 9, 9)),
    ]
    feeds.stream_grid_latest(spark, land("grid_responses", newer_batch), runs, out)
    result_df = feeds.stream_grid_latest(
        spark, land("grid_responses", older_batch), runs, out
    )
    assert collect_rows(result_df, "ts") == [
        ("FI", 245, NOON, 1, 1),
        ("FI", 245, NOON + HOUR, 3, 4),
    ]
    skipped_df = spark.read.parquet(f"{out}/skipped_responses").select(
        "response_id", "fault"
    )
    assert collect_rows(skipped_df, "response_id") == [(2, "failed"), (3, "unreadable")]


def test_keeps_first_valid_weather_value_from_latest_run(spark, land, runs, out):
    def make_forecast_row(seq, run_id, value):
        return (seq, run_id, NOON, {"Pori": {"Wind speed": {"value": value}}})

    first_batch = [
        make_forecast_row(7, NEW, 7.0),
        make_forecast_row(2, NEW, float("nan")),
    ]
    second_batch = [
        make_forecast_row(4, NEW_TWIN, 4.0),
        make_forecast_row(1, OLD, 1.0),
        make_forecast_row(0, UNKNOWN, 0.0),
    ]
    result_df = feeds.stream_weather_latest(
        spark, land("weather_forecasts", first_batch, second_batch), runs, out
    )
    assert collect_rows(result_df) == [("FI", "wind_pori", NOON, 4, 4)]


def test_aggregates_quotes_from_same_run_across_batches(spark, land, runs, out):
    first_batch = [(NEW_TWIN, NOON, 10.0), (NEW, NOON, 99.0)]
    late_batch = [
        (NEW_TWIN, NOON + HOUR / 4, 20.0),
        (NEW_TWIN, NOON, None),
        (OLD, NOON, 99.0),
    ]
    feeds.stream_price_upsert(spark, land("price_quotes", first_batch), runs, out)
    result_df = feeds.stream_price_upsert(
        spark, land("price_quotes", late_batch), runs, out
    )
    assert collect_rows(result_df) == [("FI", NOON, 15, 2, NEW_TWIN)]


def test_loads_each_price_file_once_regardless_of_age(spark, tmp_path, out):
    prices_dir = tmp_path / "prices"
    prices_dir.mkdir()
    header = "MapCode\tDateTime(UTC)\tPrice[Currency/MWh]"
    for filename, price in {
        "2025 10.csv": 10,
        "2025_11.csv": 30,
        "2025_11.csv.bak": 999,
    }.items():
        (prices_dir / filename).write_text(f"{header}\nFI\t{NOON:%F %T}\t{price}\n")
        os.utime(prices_dir / filename, (0, (NOON - price * 24 * HOUR).timestamp()))
        result_df = feeds.incremental_price_load(spark, Landing(str(prices_dir)), out)
    assert collect_rows(result_df) == [("FI", NOON, 20, 2)]
    assert spark.read.parquet(f"{out}/loaded_files").count() == 2


def test_price_file_with_missing_column_loads_after_header_fix(spark, tmp_path, out):
    csv_path = tmp_path / "prices/2025_10.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(f"MapCode\tDateTime(UTC)\tPrice\nFI\t{NOON:%F %T}\t7\n")
    with pytest.raises(
        StreamingQueryException, match="2025_10.csv has no column for price"
    ):
        feeds.incremental_price_load(spark, Landing(str(csv_path.parent)), out)
    assert not Path(out, "loaded_files").exists()
    csv_path.write_text(csv_path.read_text().replace("Price", "Price[Currency/MWh]"))
    result_df = feeds.incremental_price_load(spark, Landing(str(csv_path.parent)), out)
    assert collect_rows(result_df) == [("FI", NOON, 7, 1)]


def make_document(document_id, as_of, real_price):
    """Build a document row with two hours of history before ``as_of`` and a forecast at ``as_of``."""
    entries = [
        {
            "timestamp": (as_of + n * HOUR).isoformat(),
            "real_price": real_price,
            "pred_price": 10,
        }
        for n in (-2, -1, 0)
    ]
    return (
        document_id,
        "FI",
        as_of,
        json.dumps({"history": entries[:2], "forecast": entries[2:]}),
    )


def test_keeps_latest_document_per_hour_including_nulls(spark, land, out):
    newer_batch = [make_document(1, NOON, None), (3, "FI", NOON, "{")]
    older_batch = [make_document(2, NOON - HOUR, 50)]
    forecasts.stream_forecast_timeline(
        spark, land("forecast_documents", newer_batch), out
    )
    result_df = forecasts.stream_forecast_timeline(
        spark, land("forecast_documents", older_batch), out
    )
    assert [row[2:] for row in collect_rows(result_df, "ts")] == [
        (2, "history", 5, 1),
        (1, "history", None, 1),
        (1, "history", None, 1),
        (1, "forecast", None, 1),
    ]
    assert spark.read.parquet(f"{out}/faulty_documents").first().fault == "unreadable"


def test_late_documents_update_metrics_for_publication_date(spark, land, out):
    first_batch = [make_document(1, NOON, 30), make_document(2, NOON, None)]
    late_batch = [make_document(3, NOON - HOUR, 70)]
    result_df = forecasts.stream_accuracy_monitor(
        spark, land("forecast_documents", first_batch, late_batch), out
    )
    assert collect_rows(result_df) == [("FI", date(2025, 10, 20), 2, 4, 4)]


def test_incremental_feature_loads_match_full_refresh(spark, odd_dir, out, monkeypatch):
    def interrupt_write(*args):
        raise InterruptedError

    cutoff = "2025-08-31 21:00:00"
    features.refresh_features(
        read_hourly_series(spark, odd_dir).where(col("ts") < cutoff), out
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(features, "write_text", interrupt_write)
        features.refresh_feature_table(spark, odd_dir, out)
    features.refresh_feature_table(spark, odd_dir, out)
    expected = as_pandas(run_sql(TRAINING_FEATURES, odd_dir))
    expected["load_number"] = 1 + (expected.ts >= cutoff)
    assert_same_rows(features.refresh_feature_table(spark, odd_dir, out), expected)


def test_appends_late_hours_to_feature_table_without_updating_existing_rows(
    spark, land, out
):
    def make_hourly_rows(zone, hour_offsets):
        return [(zone, NOON + n * HOUR, float(n), *[1.0] * 8) for n in hour_offsets]

    first_batch = make_hourly_rows(
        "FI", [n for n in range(172) if n not in (5, 170)]
    ) + make_hourly_rows("SE", range(169))
    features.stream_feature_table(spark, land("hourly_snapshots", first_batch), out)
    second_batch = make_hourly_rows("FI", [5, 170, 171, 172]) + make_hourly_rows(
        "SE", [169]
    )
    result_df = features.stream_feature_table(
        spark, land("hourly_snapshots", second_batch), out
    )
    actual_df = result_df.select("zone", "price", "price_lag_168", "load_number")
    assert collect_rows(actual_df, "zone", "price") == [
        *[("FI", 168, 0, 2), ("FI", 169, 0, 1), ("FI", 170, 2, 2)],
        *[("FI", 171, 1, 1), ("FI", 172, 4, 2), ("SE", 168, 0, 1), ("SE", 169, 1, 2)],
    ]


def test_hourly_upsert_merges_and_partitions_in_one_shuffle(
    spark, out, monkeypatch, capsys
):
    def explain_and_save(writer, *args, **kwargs):
        writer._df.explain()
        original_save(writer, *args, **kwargs)

    table = feeds.GRID_HOURLY
    updates_df = create_local_dataframe(
        spark, [("FI", "wind", NOON, 4.0, 1)] * 2, table.schema
    )
    original_save = type(updates_df.write).save
    monkeypatch.setattr(type(updates_df.write), "save", explain_and_save)
    table.upsert(updates_df, out, 0)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_rows(table.read(spark, out)) == [("FI", "wind", NOON, 8, 2)]
