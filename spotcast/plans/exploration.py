"""Exploratory analysis of price distributions, trends and feature correlations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    max_by,
    row_number,
    when,
)

from spotcast.functions.clock import calendar_fields, day_name, month_name
from spotcast.functions.numbers import TOLERANCE
from spotcast.market import FEATURES, MEASURES, PRICE
from spotcast.operators.combine import keep_first, union_tables
from spotcast.operators.correlation import (
    correlation_matrix,
    correlations_with,
    pairwise_correlations,
)
from spotcast.operators.features import training_features
from spotcast.operators.fill import interpolate
from spotcast.operators.quantiles import box_statistics, describe, describe_approx
from spotcast.operators.resample import daily_means
from spotcast.operators.series import ZONES, Series, trailing_mean
from spotcast.plans.prices import hourly_prices
from spotcast.session import run_concurrently
from spotcast.sources.raw_rows import parse_grid
from spotcast.sources.tables import read_hourly_series, read_table
from spotcast.storage import resolve_output_dir, materialize, write_tables

PROFILED_COLUMNS = (PRICE, *FEATURES)
TREND_DAYS = 7

# Calendar fields with a display label: field -> (label column, label function).
_CALENDAR_NAMES = {
    "day_of_week": ("day_name", day_name),
    "month": ("month_name", month_name),
}


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone summary statistics, with exact quartiles, for price and every feature."""
    hourly_df, zones = _read_measured_series(spark, data_dir)
    return describe(training_features(hourly_df, zones), zones, PROFILED_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's full correlation matrix of price and features."""
    features = training_features(read_hourly_series(spark, data_dir))
    return correlation_matrix(features, ZONES.keys, PROFILED_COLUMNS)


def pairwise_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone correlations of unfilled measures using pairwise-complete observations."""
    return pairwise_correlations(
        read_hourly_series(spark, data_dir), ZONES.keys, MEASURES
    )


def price_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's features by their signed correlation with price."""
    return _rank_price_correlations(
        training_features(read_hourly_series(spark, data_dir))
    )


def price_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of prices by zone and local hour of day."""
    return _price_box_statistics(*_read_filled_prices(spark, data_dir), "hour")


def price_box_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of prices by zone and local day of the week."""
    return _price_box_statistics(*_read_filled_prices(spark, data_dir), "day_of_week")


def price_box_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of prices by zone and calendar month, pooled across years."""
    return _price_box_statistics(*_read_filled_prices(spark, data_dir), "month")


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's mean price per local day and its trailing seven-day mean."""
    prices, _ = _read_filled_prices(spark, data_dir)
    return _daily_trend(prices)


def peak_price_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest mean price per zone, breaking ties by earliest date."""
    return _peak_days(daily_price_trend(spark, data_dir))


def describe_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's raw readings in a single pass, with approximate quartiles."""
    readings = parse_grid(read_table(spark, data_dir, "grid_readings")).select(
        "zone",
        col("series").alias("feed"),
        when(col("fault").isNull(), col("value")).alias("value"),
    )
    return describe_approx(readings, ["zone", "feed"], "value")


def price_cycles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles by hour, weekday and month, pooled across zones."""
    fields = calendar_fields("ts")
    cycles = {
        "hour": fields["hour"],
        "weekday": fields["day_of_week"],
        "month": fields["month"],
    }
    prices = (
        hourly_prices(read_table(spark, data_dir, "price_lines"))
        .withColumns(cycles)
        .unpivot(PRICE, list(cycles), "cycle", "bucket")
    )
    return describe_approx(prices, ["cycle", "bucket"], PRICE).drop("mean", "std")


def price_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory tables, named after their queries, and return a per-zone summary."""
    report_dir = resolve_output_dir(spark, "price_exploration_report", output_dir)
    hourly_df, zones = _read_measured_series(spark, data_dir)
    features, prices = run_concurrently(
        spark,
        [
            lambda: materialize(training_features(hourly_df, zones)),
            lambda: materialize(_fill_prices(hourly_df, zones)),
        ],
    )
    tables = write_tables(
        spark,
        report_dir,
        describe_features=lambda: describe(features, zones, PROFILED_COLUMNS),
        feature_correlations=lambda: correlation_matrix(
            features, ZONES.keys, PROFILED_COLUMNS
        ),
        price_correlation_ranking=lambda: _rank_price_correlations(features),
        price_box_by_hour=lambda: _price_box_statistics(prices, zones, "hour"),
        price_box_by_weekday=lambda: _price_box_statistics(
            prices, zones, "day_of_week"
        ),
        price_box_by_month=lambda: _price_box_statistics(prices, zones, "month"),
        daily_price_trend=lambda: _daily_trend(prices),
    )
    return _summarize_zones(prices, features, tables)


def _read_measured_series(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Series]:
    hourly_df = read_hourly_series(spark, data_dir)
    return hourly_df, ZONES.measured(hourly_df)


def _read_filled_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Series]:
    hourly_df, zones = _read_measured_series(spark, data_dir)
    return _fill_prices(hourly_df, zones), zones


def _fill_prices(hours: DataFrame, zones: Series) -> DataFrame:
    return interpolate(hours.select("zone", "ts", PRICE), zones, [PRICE])


def _rank_price_correlations(features: DataFrame) -> DataFrame:
    window = Window.partitionBy("zone").orderBy(
        desc_nulls_last("correlation"), "column_name"
    )
    correlations = correlations_with(features, ZONES.keys, PROFILED_COLUMNS, PRICE)
    return correlations.withColumn("position", row_number().over(window))


def _price_box_statistics(prices: DataFrame, zones: Series, field: str) -> DataFrame:
    df = prices.withColumn(field, calendar_fields("ts")[field])
    stats_df = box_statistics(df, zones.split_by(field), PRICE)
    if field not in _CALENDAR_NAMES:
        return stats_df
    label_col, label_fn = _CALENDAR_NAMES[field]
    stat_cols = stats_df.drop("zone", field).columns
    return stats_df.select(
        "zone", field, label_fn(col(field)).alias(label_col), *stat_cols
    )


def _daily_trend(prices: DataFrame) -> DataFrame:
    # Each zone has at most 366 daily rows per year, so it fits in a single window partition.
    window = Window.partitionBy("zone").orderBy("day")
    return (
        daily_means(prices, ZONES.keys, PRICE)
        .withColumnRenamed("mean", "mean_price")
        .withColumn("trend_7d", trailing_mean("mean_price", TREND_DAYS, window))
    )


def _peak_days(daily_df: DataFrame) -> DataFrame:
    peaks = (
        daily_df.withColumn(
            "peak_price", F.max("mean_price").over(Window.partitionBy("zone"))
        )
        .filter(col("peak_price") - col("mean_price") <= TOLERANCE)
        .select("zone", col("day").alias("peak_day"), "peak_price", "hours")
    )
    return keep_first(peaks, ZONES.keys, ["peak_day"])


def _summarize_zones(
    prices: DataFrame, features: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    daily_df = tables["daily_price_trend"]
    metrics_df = union_tables(
        [
            prices.groupBy("zone").agg(
                count("*").alias("hours"), avg(PRICE).alias("mean")
            ),
            features.groupBy("zone").agg(count("*").alias("feature_rows")),
            _peak_days(daily_df).drop("hours"),
            daily_df.select("zone", "day", "trend_7d"),
            tables["price_box_by_hour"].select("zone", "median"),
            tables["price_correlation_ranking"].filter(
                col("column_name") == "residual_demand"
            ),
        ]
    )
    return metrics_df.groupBy("zone").agg(
        F.max("hours").alias("hours"),
        coalesce(F.max("feature_rows"), lit(0)).alias("feature_rows"),
        F.max("mean").alias("mean_price"),
        F.max("peak_day").alias("peak_day"),
        F.max("peak_price").alias("peak_price"),
        max_by("trend_7d", "day").alias("latest_trend"),
        F.max("median").alias("highest_hour_median"),
        F.max("correlation").alias("residual_demand_correlation"),
    )
