"""Tests for scoring and publishing daily runs, with a single-machine ridge model as reference."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from spotcast.plans import live_frames, reports
from spotcast.plans.baselines import ridge_baseline
from spotcast.plans.history_sql import HISTORY_FEATURES
from spotcast.plans.live_frames_sql import SERVING_FEATURES
from spotcast.sources import documents
from spotcast.sources.tables import read_hourly_series
from spotcast.storage import replace_partitions
from tests.brute_force import ridge_forecasts
from tests.odd_tables import RUN
from tests.support import parse_instant, collect_rows


@pytest.fixture(scope="module")
def expected(odd_dir):
    """Return the reference ridge model's hourly predictions for every run."""
    return ridge_forecasts(odd_dir).sort_values("ts")


@pytest.fixture(scope="module")
def ridge(spark, odd_dir):
    """Return the fitted ridge baseline."""
    return ridge_baseline(read_hourly_series(spark, odd_dir))


def read_published_documents(output_dir: Path) -> dict[int, dict]:
    """Read the documents in a job's output directory, keyed by run ID."""
    files = output_dir.glob("documents/*/part-*")
    published = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    by_run = {document["run_id"]: document for document in published}
    assert len(by_run) == len(published)
    return by_run


def test_interrupted_partition_overwrite_loses_no_documents(
    spark, tmp_path, monkeypatch
):
    def publish(run_id):
        values = [f"1D AS {name}" for name in documents.VALUE_FIELDS]
        timestamps = [f"timestamp'2025-10-01' AS {name}" for name in ("as_of", "ts")]
        keys = (f"{run_id}L AS run_id", "'FI' AS zone", "'history' AS segment")
        documents.write_documents(
            spark.range(1).selectExpr(*keys, *timestamps, *values), str(tmp_path)
        )

    def fail_after_partial_overwrite(df, *args, **kwargs):
        replace_partitions(
            df.where(col("body").contains('"run_id":2')), *args, **kwargs
        )
        raise InterruptedError

    publish(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(documents, "replace_partitions", fail_after_partial_overwrite)
        publish(2)
    publish(3)
    assert read_published_documents(tmp_path).keys() == {1, 2, 3}


def test_scoring_input_follows_the_given_feature_list(spark, odd_dir, caplog):
    actual_df = live_frames.scoring_input(
        spark, odd_dir, ["price_lag_24", "wind_pori", "tide"]
    )
    assert actual_df.columns == [
        "run_id",
        "segment",
        "ts",
        "price_lag_24",
        "wind_pori",
        "tide",
    ]
    values_df = (
        actual_df.where(col("run_id") == RUN).select(actual_df.columns[3:]).distinct()
    )
    assert set(collect_rows(values_df)) == {(None, 0, 0), (0, 0, 0)}
    assert "tide is absent" in caplog.text and "wind_pori is absent" in caplog.text


def test_document_file_report_date_comes_from_modification_time(spark, tmp_path):
    entries = [
        {
            "timestamp": f"2025-03-30T0{hour}:00:00+02:00",
            "real_price": price,
            "pred_price": 1,
        }
        for hour, price in enumerate([50, -10, -10, None, 90])
    ]
    file = tmp_path / "documents/zone=FI/results.json"
    file.parent.mkdir(parents=True)
    file.write_text(
        json.dumps({"history": entries[:3], "forecast": entries[3:]}, indent=4)
    )
    os.utime(file, (0, parse_instant("2025-03-30 00:30").timestamp()))
    reports.report_document_files(spark, f"{tmp_path}/documents", f"{tmp_path}/out")
    snapshot_df = spark.read.parquet(f"{tmp_path}/out/market_snapshot").drop(
        "document_id", "day"
    )
    assert collect_rows(snapshot_df) == [("FI", 4, 3, -1, "01:00", 9, "05:00")]
