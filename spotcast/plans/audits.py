"""Data quality audits of the raw history: coverage, validation and row counts per stage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count_if, lit, when

from spotcast.functions.clock import count_hours_inclusive
from spotcast.market import STATIONS
from spotcast.operators.resample import edge_hours, resample_hourly
from spotcast.operators.series import ZONE_FEEDS
from spotcast.plans.history import (
    aligned_hours,
    history_features,
    observed_at_all_stations,
    zone_hours,
)
from spotcast.sources.raw_rows import (
    aggregate_with_quarantine,
    parse_grid,
    parse_history,
)
from spotcast.sources.tables import read_history, read_table
from spotcast.storage import resolve_output_dir, materialize


def validate_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw rows by source, zone and validation status (``verdict``).

    The status is the first match among ``ignored_file``, ``no_zone``, ``bad_time``,
    ``missing_value`` and ``ok``. Rows without a zone or timestamp are written to ``quarantine``.
    """
    is_complete = coalesce("value", col("wind") + col("temp")).isNotNull()
    status = coalesce("fault", when(is_complete, "ok").otherwise("missing_value"))
    counts_df = aggregate_with_quarantine(
        parse_history(read_history(spark, data_dir)),
        ["source", coalesce("zone", lit("")).alias("zone"), status.alias("verdict")],
        [],
        resolve_output_dir(spark, "validate_raw_files", output_dir),
    )
    return counts_df.groupBy("source", "zone", "verdict").agg(
        F.sum("row_count").alias("row_count")
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and number of hours with data for each raw series."""
    keys = ["source", "zone", "series"]
    hourly_df = resample_hourly(
        parse_history(read_history(spark, data_dir)),
        keys,
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        bool_or(coalesce("value", "wind", "temp").isNotNull()).alias("covered"),
    )
    return hourly_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_hours_inclusive(F.min("ts"), F.max("ts")).alias("span_hours"),
        count_if("covered").alias("covered_hours"),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per zone at each pipeline stage, from the raw files to the feature table."""

    def count_span_hours(series: str) -> Column:
        observed_ts = when(col(f"has_{series}"), col("ts"))
        return count_hours_inclusive(F.min(observed_ts), F.max(observed_ts)).alias(
            f"{series}_hours"
        )

    def count_rows_per_zone(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("zone").agg(F.count("*").alias(output_col))

    hourly_df = zone_hours(read_history(spark, data_dir))
    return (
        hourly_df.groupBy("zone")
        .agg(
            count_span_hours("price"),
            *[
                count_if(f"has_{station}").alias(f"{station}_hours")
                for station in STATIONS
            ],
            count_if(observed_at_all_stations()).alias("weather_hours"),
            count_span_hours("nuclear"),
            count_span_hours("solar"),
        )
        .join(
            count_rows_per_zone(aligned_hours(hourly_df), "aligned_rows"),
            "zone",
            "left",
        )
        .join(
            count_rows_per_zone(history_features(hourly_df), "feature_rows"),
            "zone",
            "left",
        )
        .fillna(0)
    )


def feed_preview(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the first and last ``count`` hourly means of each grid feed."""
    readings_df = parse_grid(read_table(spark, data_dir, "grid_readings"))
    hourly_df = resample_hourly(
        readings_df.withColumnRenamed("series", "feed"),
        ZONE_FEEDS.keys,
        avg("value").alias("value"),
    )
    preview_df = edge_hours(materialize(hourly_df), ZONE_FEEDS.keys, count)
    return preview_df.select("zone", "feed", "edge", "position", "ts", "value")
