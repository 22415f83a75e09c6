"""Queries on stored hourly series: gap filling, lags, training features and snapshots."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, greatest, lag, lit

from spotcast.functions.clock import add_hours
from spotcast.market import MEASURES, PRICE
from spotcast.operators.features import PRICE_LAGS, add_time_lags, training_features
from spotcast.operators.fill import (
    backward_fill,
    count_missing,
    forward_fill,
    interpolate,
)
from spotcast.operators.series import ZONES, apply_row_window
from spotcast.session import run_concurrently
from spotcast.sources.snapshots import read_snapshot, write_snapshot
from spotcast.sources.tables import SCHEMAS, read_hourly_series, read_table
from spotcast.storage import resolve_output_dir, write_table

log = logging.getLogger(__name__)


def build_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that have a price and all 19 features to ``feature_table`` and return them."""
    hourly_df = read_hourly_series(spark, data_dir)
    features_dir = resolve_output_dir(spark, "build_training_features", output_dir)
    features = write_table(training_features(hourly_df), features_dir, "feature_table")
    counts = run_concurrently(spark, [features.count, hourly_df.count])
    log.info("%d of %d hourly rows have all features", *counts)
    return features


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per zone and measure before and after filling, ranked by most missing."""
    return count_missing(read_hourly_series(spark, data_dir), ZONES.keys, MEASURES)


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate interior gaps and fill leading and trailing nulls with the nearest value."""
    return interpolate(read_hourly_series(spark, data_dir), ZONES, MEASURES)


def fill_gaps_by_length(
    spark: SparkSession, data_dir: str, max_gap: int = 4
) -> DataFrame:
    """Interpolate gaps of up to ``max_gap`` rows and forward-fill longer ones."""
    return interpolate(read_hourly_series(spark, data_dir), ZONES, MEASURES, max_gap)


def forward_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps with the last non-null value. Unlike interpolation, this leaks no future data."""
    return forward_fill(read_hourly_series(spark, data_dir), ZONES, MEASURES)


def backward_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps with the next non-null value, leaving trailing nulls unfilled."""
    return backward_fill(read_hourly_series(spark, data_dir), ZONES, MEASURES)


def price_lags_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 24-hour and 168-hour price lags alongside the model's row-based lags.

    ``misaligned`` flags rows where missing hours shift a row-based lag to a different timestamp.
    """

    def build_row_lags(window: WindowSpec) -> dict[str, Column]:
        mismatches = [
            add_hours(lag("ts", n).over(window), n) != col("ts") for n in PRICE_LAGS
        ]
        lags = {f"price_lag_{n}": lag(PRICE, n).over(window) for n in PRICE_LAGS}
        return {**lags, "misaligned": greatest(*mismatches, lit(False))}

    prices = read_hourly_series(spark, data_dir).select("zone", "ts", PRICE)
    zones = ZONES.measured(prices)
    time_lagged_df = add_time_lags(prices, zones, PRICE, PRICE_LAGS)
    return apply_row_window(time_lagged_df, zones, max(PRICE_LAGS), build_row_lags)


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the series to the ``hourly_series`` CSV snapshot and return the reloaded rows."""
    hourly_df = read_table(spark, data_dir, "hourly_snapshots")
    snapshot_dir = resolve_output_dir(spark, "snapshot_round_trip", output_dir)
    write_snapshot(hourly_df, snapshot_dir, "hourly_series")
    schema = SCHEMAS["hourly_snapshots"]
    reloaded = read_snapshot(
        spark, snapshot_dir, "hourly_series", schema, keep_text=True
    )
    return reloaded.select("zone", "ts", "ts_text", *MEASURES)
