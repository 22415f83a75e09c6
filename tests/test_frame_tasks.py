"""Tests that live frame partition sizes stay bounded, even for runs with few responses."""

import pytest

from spotcast.operators import series
from spotcast.plans import live_frames
from tests.support import parse_instant, write_input_tables, largest_task_share


@pytest.fixture
def priced_runs(spark, tmp_path, monkeypatch):
    """Write runs with only one price quote each, spanning enough hours for eight tasks per core."""
    run_ids = range(80 * spark.sparkContext.defaultParallelism)
    start = parse_instant("2025-10-27")
    monkeypatch.setattr(series, "ROWS_PER_TASK", 4090)
    return write_input_tables(
        tmp_path,
        fetch_runs=[(run_id, "FI", start) for run_id in run_ids],
        price_quotes=[(run_id, start, 1.0) for run_id in run_ids],
    )


def test_features_of_sparse_runs_are_partitioned_by_output_size(spark, priced_runs):
    share = largest_task_share(live_frames.serving_features(spark, priced_runs))
    assert share < 0.5 / spark.sparkContext.defaultParallelism


def test_scoring_input_of_sparse_runs_is_partitioned_by_output_size(spark, priced_runs):
    share = largest_task_share(live_frames.scoring_input(spark, priced_runs))
    assert share < 0.5 / spark.sparkContext.defaultParallelism
