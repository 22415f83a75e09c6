"""Tests for query plans, empty inputs, shared storage and the CLI."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sin,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from spotcast import cli, storage
from spotcast.operators.features import add_time_lags, training_features
from spotcast.operators.fill import interpolate
from spotcast.operators.series import ZONES
from spotcast.plans import (
    baselines,
    exploration,
    hourly_series,
    live_frames,
    prices,
    reports,
)
from spotcast.session import run_concurrently
from spotcast.sources.tables import read_hourly_series, read_live_feeds
from tests.support import assert_same_rows


def get_physical_plan(df, capsys) -> str:
    """Return the formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    """Count the Exchange nodes in a formatted plan."""
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (reports.price_outlook, 0),
        (reports.raw_data_view, 0),
        (prices.dedupe_price_lines, 1),
        (hourly_series.fill_hourly_gaps, 1),
        (hourly_series.price_lags_by_time, 1),
        (exploration.describe_features, 1),
        (exploration.price_box_by_hour, 1),
        (exploration.peak_price_day, 1),
        (baselines.naive_baseline_errors, 1),
    ],
)
def test_queries_have_expected_shuffle_count(
    spark, sample_dir, capsys, query, expected
):
    plan = get_physical_plan(query(spark, sample_dir), capsys)
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_for_runs_filters_quotes_to_selected_runs(spark, sample_dir, either_size):
    feeds = read_live_feeds(spark, sample_dir)
    for predicate in (col("run_id") % 2 == 1, lit(False)):
        quotes = feeds.for_runs(feeds.runs.where(predicate)).price_quotes
        assert_same_rows(
            quotes.drop("price"), feeds.price_quotes.where(predicate).drop("price")
        )


def test_for_runs_pushes_down_filter_for_few_runs(spark, sample_dir, capsys):
    feeds = read_live_feeds(spark, sample_dir)
    assert "In(run_id," in get_physical_plan(
        feeds.for_runs(feeds.runs).grid_responses, capsys
    )


def test_for_runs_avoids_shuffle_for_many_runs(spark, sample_dir, capsys):
    feeds = read_live_feeds(spark, sample_dir)
    extra_runs_df = spark.range(-1500, 0).selectExpr(
        "id AS run_id", "'FI' AS zone", "now() AS as_of"
    )
    is_odd_run = col("run_id") % 2 == 1
    filtered_feeds = feeds.for_runs(feeds.runs.where(is_odd_run).union(extra_runs_df))
    assert [
        count_shuffles(get_physical_plan(df, capsys)) for df in filtered_feeds.answers
    ] == [0, 0, 0]
    assert (
        filtered_feeds.price_quotes.count()
        == feeds.price_quotes.where(is_odd_run).count()
    )


def test_split_feeds_use_partition_pruning(spark, sample_dir, tmp_path, capsys):
    feeds = read_live_feeds(spark, sample_dir)
    parity = pmod("run_id", lit(2)).cast("int")
    parts = list(feeds.split(feeds.runs.withColumn("part", parity), 2, str(tmp_path)))
    for part_id, part in enumerate(parts):
        assert re.search(
            rf"PartitionFilters: .* = {part_id}\)",
            get_physical_plan(part.price_quotes, capsys),
        )
        assert_same_rows(
            part.grid_responses, feeds.grid_responses.where(parity == part_id)
        )


def test_gap_filling_reuses_exchange_for_long_series(
    spark, sample_dir, huge_data, capsys
):
    filled_df = hourly_series.fill_hourly_gaps(spark, sample_dir)
    filled_df.collect()
    assert "ReusedExchange" in get_physical_plan(filled_df, capsys)


@pytest.mark.parametrize(
    "query", [live_frames.serving_features, reports.market_snapshot]
)
def test_filters_do_not_reparse_json_bodies(spark, sample_dir, capsys, query):
    conditions = re.findall(
        "^Condition : .*", get_physical_plan(query(spark, sample_dir), capsys), re.M
    )
    assert not [
        condition
        for condition in conditions
        if "from_json" in condition or "RLIKE" in condition
    ]


@pytest.mark.parametrize("seconds_apart", [600, 0.5])
@pytest.mark.parametrize(
    "operator",
    [
        training_features,
        lambda df: interpolate(df, ZONES, ["price"]),
        lambda df: add_time_lags(df, ZONES, "price", [24]),
    ],
)
def test_skewed_zone_is_distributed_across_partitions(
    spark, sample_dir, operator, seconds_apart
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    measure_cols = read_hourly_series(session, sample_dir).columns[2:]
    skewed_df = session.range(120_000).select(
        lit("hot").alias("zone"),
        timestamp_seconds(col("id") * seconds_apart).alias("ts"),
        *[when(col("id") % 999 > 0, sin("id")).alias(name) for name in measure_cols],
    )
    result = (
        operator(skewed_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert result.task.value_counts(normalize=True).max() < 0.3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.get_shared_dir(cluster_session) == "hdfs:///shared"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_cli_passes_options_to_job(spark, sample_dir, tmp_path):
    output_path = f"{tmp_path}/preview"
    cli.main(
        [
            "feed_preview",
            "--data-dir",
            sample_dir,
            "--count",
            "3",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).agg(F.max("position")).first()[0] == 3


def test_every_job_prints_help(capsys):
    for name in cli.list_jobs():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert "--save" in capsys.readouterr().out
