"""Tests for live frames on many small random runs with arbitrary feed ranges and gaps."""

import json
import random

import pytest

from spotcast.market import GRID_DATASETS, WEATHER_SIGNALS
from spotcast.plans import live_frames, live_frames_sql
from spotcast.sources.tables import read_table
from tests.support import (
    HOUR,
    assert_same_rows,
    parse_instant,
    write_input_tables,
    largest_task_share,
    run_sql,
)

DAY_START = parse_instant("2025-10-27 00:00+02:00")
# Hour offsets from DAY_START: at, near and far outside each run window boundary.
OFFSETS = (
    -900,
    -314,
    -313,
    -200,
    -169,
    -168.5,
    -168,
    -167,
    -50,
    0,
    0.25,
    70,
    95,
    95.5,
    96,
    400,
)


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory):
    """Write input tables for 150 random runs with at most a few values per feed."""
    rng = random.Random(3)
    runs = []
    responses = []
    forecasts = []
    quotes = []

    def generate_readings():
        count = rng.choice([0, 0, 1, 2, 4])
        timestamps = [DAY_START + n * HOUR for n in rng.choices(OFFSETS, k=count)]
        return [
            (ts, rng.choice([None, rng.random(), rng.random()])) for ts in timestamps
        ]

    for run_id in range(150):
        runs.append((run_id, "FI", DAY_START + rng.choice([0, 0.01, 14, 23.9]) * HOUR))
        quotes += [
            (run_id, *quote) for quote in generate_readings() + generate_readings()
        ]
        for dataset_id in GRID_DATASETS:
            data = [
                {"startTime": ts.isoformat(), "value": value}
                for ts, value in generate_readings()
            ]
            responses.append(
                (len(responses), run_id, dataset_id, 200, json.dumps({"data": data}))
            )
        for station, parameter in WEATHER_SIGNALS.values():
            for ts, value in generate_readings():
                forecasts.append(
                    (
                        len(forecasts),
                        run_id,
                        ts,
                        {station: {parameter: {"value": value}}},
                    )
                )
    return write_input_tables(
        tmp_path_factory.mktemp("random"),
        fetch_runs=runs,
        grid_responses=responses,
        weather_forecasts=forecasts,
        price_quotes=quotes,
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (live_frames.flatten_grid_responses, live_frames_sql.GRID_COLUMNS),
        (live_frames.flatten_weather_forecasts, live_frames_sql.WEATHER_COLUMNS),
    ],
    ids=["grid", "weather"],
)
def test_flattened_feeds(spark, random_dir, either_size, query, statement):
    assert_same_rows(query(spark, random_dir), run_sql(statement, random_dir))


def test_inference_frames_match_join_of_dense_feeds(spark, random_dir, tmp_path):
    frames_df = live_frames.build_inference_frame(spark, random_dir, str(tmp_path))
    assert_same_rows(frames_df, run_sql(live_frames_sql.INFERENCE_FRAMES, random_dir))
    health_df = spark.read.parquet(f"{tmp_path}/run_health")
    assert_same_rows(health_df, run_sql(live_frames_sql.RUN_HEALTH, random_dir))
    assert (
        spark.read.csv(f"{tmp_path}/inference_frames", header=True).count()
        == frames_df.count()
    )


def test_run_spine_from_single_file_is_spread_across_partitions(spark, random_dir):
    spine_df = live_frames.build_run_spine(read_table(spark, random_dir, "fetch_runs"))
    assert largest_task_share(spine_df) < 0.25
