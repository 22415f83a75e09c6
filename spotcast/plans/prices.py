"""Queries that use only official price data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    try_divide,
    when,
)

from spotcast.functions.clock import format_local_timestamp
from spotcast.functions.numbers import to_cents_per_kwh, finite_or_null
from spotcast.market import HOME_ZONE, PRICE
from spotcast.models.splits import assign_split
from spotcast.operators.combine import align_time_series, keep_first, keep_last
from spotcast.operators.fill import interpolate
from spotcast.operators.resample import add_missing_steps, dense_size, resample_hourly
from spotcast.operators.series import ZONES, apply_row_window, tasks_for
from spotcast.plans.history import price_means
from spotcast.sources.raw_rows import parse_prices
from spotcast.sources.tables import read_table
from spotcast.storage import materialize


def single_zone_prices(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return one zone's dense hourly prices, with local market time and the price in c/kWh."""
    lines_df = read_table(spark, data_dir, "price_lines").filter(
        col("map_code") == zone
    )
    return dense_prices(lines_df).select(
        "ts",
        format_local_timestamp("ts").alias("local_time"),
        PRICE,
        to_cents_per_kwh(col(PRICE)).alias("price_c_kwh"),
    )


def dedupe_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first loaded line per zone and timestamp, counting copies and flagging price conflicts."""
    lines_df = parse_prices(read_table(spark, data_dir, "price_lines")).select(
        "zone", "ts", "raw.line_id", "raw.file_name", col("value").alias(PRICE)
    )
    return keep_first(
        lines_df,
        ["zone", "ts"],
        ["line_id"],
        count("ts").alias("copies"),
        coalesce(F.min(PRICE) < F.max(PRICE), lit(False)).alias("conflicting"),
    ).filter(col("copies") > 0)


def combine_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly file prices, falling back to live quotes; ``origin`` identifies the source."""
    hourly_df = materialize(
        hourly_prices(read_table(spark, data_dir, "price_lines")).drop("quotes")
    )
    bounds_df = materialize(_first_and_last_hours(hourly_df))
    file_prices_df = add_missing_steps(
        hourly_df, ZONES.measured(bounds_df, dense_size())
    )
    raw_quotes_df = read_table(spark, data_dir, "price_quotes")
    quotes_df = hourly_quotes(raw_quotes_df, read_table(spark, data_dir, "fetch_runs"))
    # Empty hours compress to almost nothing, so size tasks by row count instead of shuffle bytes.
    [file_row_count] = (
        bounds_df.groupBy("zone")
        .agg(dense_size().alias("size"))
        .agg(F.sum("size"))
        .first()
    )
    num_tasks = tasks_for(spark, (file_row_count or 0) + raw_quotes_df.count())
    source_dfs = [
        file_prices_df.select("zone", "ts", col(PRICE).alias("files")),
        latest_quotes(quotes_df).select(
            "zone", "ts", try_divide("total", "quotes").alias("live")
        ),
    ]
    return align_time_series(source_dfs, ZONES, num_tasks).select(
        "zone",
        "ts",
        coalesce("files", "live").alias(PRICE),
        when(col("files").isNotNull(), "files")
        .when(col("live").isNotNull(), "live")
        .otherwise("none")
        .alias("origin"),
    )


def persistence_error_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour persistence baseline's MAE per zone and split from the price files."""
    hourly_df = materialize(hourly_prices(read_table(spark, data_dir, "price_lines")))
    series = ZONES.measured(hourly_df, dense_size())
    filled_df = interpolate(
        add_missing_steps(hourly_df, series), series, [PRICE], fill_leading=False
    )
    abs_error = F.abs(col(PRICE) - col("yesterday"))
    return (
        apply_row_window(
            filled_df,
            series,
            24,
            lambda window: {"yesterday": lag(PRICE, 24).over(window)},
        )
        .filter(abs_error.isNotNull())
        .groupBy("zone", assign_split().alias("split"))
        .agg(count("*").alias("hours"), avg(abs_error).alias("mae"))
    )


def hourly_prices(lines_df: DataFrame) -> DataFrame:
    """Return the mean ``price`` and number of ``quotes`` per zone and hour that has a valid line."""
    return resample_hourly(parse_prices(lines_df), ZONES.keys, *price_means())


def dense_prices(lines_df: DataFrame) -> DataFrame:
    """Return the ``price`` for every hour in each zone's time range, with nulls for gaps."""
    return add_missing_steps(materialize(hourly_prices(lines_df).drop("quotes")), ZONES)


def hourly_quotes(quotes_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the sum (``total``) and count (``quotes``) of finite prices per known run and hour."""
    valid_df = quotes_df.filter(finite_or_null(PRICE).isNotNull())
    hourly_df = resample_hourly(
        valid_df, ["run_id"], F.sum(PRICE).alias("total"), count("*").alias("quotes")
    )
    return hourly_df.join(runs, "run_id")


def latest_quotes(hours: DataFrame) -> DataFrame:
    """Return the ``hourly_quotes`` row from the latest run for each zone and hour."""
    return keep_last(hours, ["zone", "ts"], ["as_of", "run_id"])


def _first_and_last_hours(hours: DataFrame) -> DataFrame:
    """Return each zone's min and max ``ts`` as two rows spanning the same range as the input."""
    bounds_df = hours.groupBy("zone").agg(array(F.min("ts"), F.max("ts")).alias("ends"))
    return bounds_df.select("zone", explode("ends").alias("ts"))
