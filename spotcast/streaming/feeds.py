"""Incremental ingestion of the grid, weather and price feeds.

Each job processes the data that landed since its last call and returns the updated table. The
result is independent of arrival order, batch boundaries and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, min_by

from spotcast.market import PRICE, WEATHER_SIGNALS
from spotcast.operators.combine import keep_last
from spotcast.operators.resample import resample_hourly
from spotcast.plans.prices import hourly_quotes, latest_quotes
from spotcast.sources.live_answers import (
    aggregate_grid_records,
    skipped_responses,
    weather_signals,
)
from spotcast.sources.raw_files import FILE_LISTING, read_price_files
from spotcast.sources.raw_rows import parse_grid, parse_prices
from spotcast.storage import materialize
from spotcast.streaming.upsert import (
    Landing,
    MergedTable,
    by_month,
    process_available_batches,
    write_batch_report,
)


def _add_up(rows: DataFrame, count: str) -> DataFrame:
    """Sum ``total`` and the column named by ``count``, grouping by all other columns."""
    keys = rows.drop("total", count).columns
    return rows.groupBy(*keys).agg(
        F.sum("total").alias("total"), F.sum(count).alias(count)
    )


GRID_HOURLY = MergedTable(
    "grid_hourly",
    "zone string, feed string, ts timestamp, total double, readings bigint",
    by_month,
    partial(_add_up, count="readings"),
    keys=("zone", "feed", "ts"),
)
GRID_LATEST = MergedTable(
    "grid_latest",
    "zone string, dataset_code int, ts timestamp, value double, response_id bigint, "
    "as_of timestamp",
    by_month,
    lambda rows: keep_last(
        rows, ["zone", "dataset_code", "ts"], ["as_of", "response_id"]
    ),
)
WEATHER_LATEST = MergedTable(
    "weather_latest",
    "zone string, signal string, ts timestamp, value double, seq bigint, as_of timestamp",
    by_month,
    lambda rows: keep_last(
        rows, ["zone", "signal", "ts"], ["as_of", bitwise_not("seq")]
    ),
)
PRICE_LATEST = MergedTable(
    "price_latest",
    "zone string, ts timestamp, total double, quotes bigint, run_id bigint, as_of timestamp",
    by_month,
    # A superseded run never becomes an hour's latest again, so keep only the latest run's sums.
    lambda rows: latest_quotes(_add_up(rows, "quotes")),
)
PRICE_HOURLY = MergedTable(
    "price_hourly",
    "zone string, ts timestamp, total double, quotes bigint",
    by_month,
    partial(_add_up, count="quotes"),
    keys=("zone", "ts"),
)


def stream_grid_hourly(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Upsert hourly means per zone and feed. Late readings update their hour regardless of age."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_grid(batch_df).withColumnRenamed("series", "feed")
        GRID_HOURLY.upsert(
            _hourly_sums(parsed_df, ["zone", "feed"], "readings"), output_dir, batch_id
        )

    process_available_batches(
        landing.stream(spark, "grid_readings"), output_dir, process_batch
    )
    merged_df = GRID_HOURLY.read(spark, output_dir)
    return merged_df.selectExpr(
        "zone", "feed", "ts", "total / readings AS value", "readings"
    )


def stream_grid_latest(
    spark: SparkSession, landing: Landing, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the mean from the latest response with a value for each zone, dataset and hour.

    Responses without usable records are reported in ``skipped_responses`` and never overwrite
    existing values.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        id_cols = ["response_id", "run_id", "dataset_code"]
        hourly_df = materialize(
            aggregate_grid_records(batch_df, id_cols, avg("value").alias("value"))
        )
        updates = hourly_df.dropna(subset=["ts", "value"]).join(runs, "run_id")
        GRID_LATEST.upsert(updates, output_dir, batch_id)
        write_batch_report(
            skipped_responses(hourly_df), output_dir, "skipped_responses", batch_id
        )

    process_available_batches(
        landing.stream(spark, "grid_responses"), output_dir, process_batch
    )
    return GRID_LATEST.read(spark, output_dir).drop("as_of")


def stream_weather_latest(
    spark: SparkSession, landing: Landing, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the latest run's value for each zone, signal and timestamp.

    Within a run, the first value received (lowest ``seq``) is kept.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        signal_values = (
            batch_df.withColumns(weather_signals())
            .unpivot(["run_id", "ts", "seq"], list(WEATHER_SIGNALS), "signal", "value")
            .dropna(subset=["value"])
            .groupBy("run_id", "signal", "ts")
            .agg(min_by("value", "seq").alias("value"), F.min("seq").alias("seq"))
        )
        WEATHER_LATEST.upsert(signal_values.join(runs, "run_id"), output_dir, batch_id)

    process_available_batches(
        landing.stream(spark, "weather_forecasts"), output_dir, process_batch
    )
    return WEATHER_LATEST.read(spark, output_dir).drop("as_of")


def stream_price_upsert(
    spark: SparkSession, landing: Landing, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the latest run's mean price per zone and hour. A run's quotes may span batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        PRICE_LATEST.upsert(hourly_quotes(batch_df, runs), output_dir, batch_id)

    process_available_batches(
        landing.stream(spark, "price_quotes"), output_dir, process_batch
    )
    merged_df = PRICE_LATEST.read(spark, output_dir)
    return merged_df.selectExpr(
        "zone", "ts", f"total / quotes AS {PRICE}", "quotes", "run_id"
    )


def incremental_price_load(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Merge the monthly price files added since the last call into the stored hourly means.

    The stream contains only file metadata. Its checkpoint prevents a file from being loaded twice,
    and ``loaded_files`` records each one. A file with a missing column fails the load before any
    of its batch is written or recorded, and the next call retries that batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_paths = [row.file_path for row in batch_df.collect()]
        lines = read_price_files(spark, landing.folder, only=file_paths)
        sums = _hourly_sums(parse_prices(lines), ["zone"], "quotes")
        PRICE_HOURLY.upsert(sums, output_dir, batch_id)
        write_batch_report(batch_df, output_dir, "loaded_files", batch_id)

    file_stream = (
        landing.reader(spark)
        .schema(FILE_LISTING)
        .load(landing.folder, "binaryFile", pathGlobFilter="*.csv")
        .select("_metadata.file_path", "length")
    )
    process_available_batches(file_stream, output_dir, process_batch)
    merged_df = PRICE_HOURLY.read(spark, output_dir)
    return merged_df.selectExpr("zone", "ts", f"total / quotes AS {PRICE}", "quotes")


def _hourly_sums(parsed_df: DataFrame, keys: list[str], count: str) -> DataFrame:
    sums = resample_hourly(
        parsed_df, keys, F.sum("value").alias("total"), F.count("value").alias(count)
    )
    return sums.filter(col(count) > 0)
