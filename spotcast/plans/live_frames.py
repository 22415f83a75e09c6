"""Transform the raw API responses of daily runs into model scoring input.

Runs never share data. Each feed is aggregated to one row per run and hour, regardless of how
many records the run received, before it is joined with the other feeds.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from spotcast.functions.clock import (
    epoch_hour,
    hour_range,
    truncate_to_hour,
    count_hours_inclusive,
    format_local_timestamp,
    run_bound,
    format_utc_timestamp,
)
from spotcast.functions.numbers import finite_or_null
from spotcast.market import (
    FEATURES,
    GRID_DATASETS,
    GRID_MEASURES,
    INPUT_MEASURES,
    MARKET_DRIVERS,
    NUCLEAR,
    PRICE,
    RUN_BOUND_HOURS,
    WEATHER_MEASURES,
)
from spotcast.operators.combine import (
    align_time_series,
    union_tables,
    add_series_aggregates,
)
from spotcast.operators.features import add_features
from spotcast.operators.fill import forward_fill, interpolate
from spotcast.operators.resample import add_missing_steps, dense_size, resample_hourly
from spotcast.operators.series import Series
from spotcast.session import run_concurrently, repartition_for_fanout
from spotcast.sources.live_answers import (
    aggregate_grid_records,
    skipped_responses,
    weather_signals,
)
from spotcast.sources.snapshots import write_snapshot
from spotcast.sources.tables import LiveFeeds, read_live_feeds, read_table
from spotcast.storage import resolve_output_dir, materialize, write_table

log = logging.getLogger(__name__)

RUNS = Series(("run_id",))
# A run filtered to its own time window has at most 409 hours.
WINDOWED_RUNS = Series(RUNS.keys, short=True)


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's fetch, scoring and display bounds and its formatted grid request times."""
    return read_table(spark, data_dir, "fetch_runs").select(
        "run_id",
        "zone",
        *[run_bound(name).alias(name) for name in RUN_BOUND_HOURS],
        format_utc_timestamp(run_bound("grid_start")).alias("request_start"),
        format_utc_timestamp(run_bound("fetch_end")).alias("request_end"),
        format_local_timestamp("as_of").alias("as_of_local"),
    )


def flatten_grid_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each run's four grid feeds into hourly columns and write ``skipped_responses``."""
    hourly_df = materialize(
        aggregate_grid_hourly(read_table(spark, data_dir, "grid_responses"))
    )
    output_path = resolve_output_dir(spark, "flatten_grid_responses", output_dir)
    write_table(skipped_responses(hourly_df), output_path, "skipped_responses")
    return grid_columns(hourly_df)


def flatten_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's four weather signals into interpolated hourly columns."""
    hourly_df = materialize(
        weather_hours(read_table(spark, data_dir, "weather_forecasts"))
    )
    series = RUNS.measured(hourly_df, dense_size())
    return interpolate(
        add_missing_steps(hourly_df, series),
        series,
        WEATHER_MEASURES,
        fill_leading=False,
    )


def price_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's dense hourly official prices for the 17 days up to its horizon end."""
    runs_df = read_table(spark, data_dir, "fetch_runs")
    hourly_df = hourly_run_prices(runs_df, read_table(spark, data_dir, "price_quotes"))
    prices_df = add_missing_steps(hourly_df, WINDOWED_RUNS)
    return prices_df.join(runs_df, "run_id").select("run_id", "zone", "ts", PRICE)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's feed availability, official price coverage and readiness to forecast."""
    feeds = read_live_feeds(spark, data_dir)
    return run_health(feeds, aggregate_grid_hourly(feeds.grid_responses))


def build_inference_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align each run's feeds into one hourly frame covering its history and horizon.

    Writes the CSV snapshots ``inference_frames`` and ``grid_feeds``, ``skipped_responses``, and
    ``run_health``, which shows the failed runs and each run's latest price and horizon end.
    """
    feeds = read_live_feeds(spark, data_dir)
    output_path = resolve_output_dir(spark, "build_inference_frame", output_dir)
    grid_df = materialize(aggregate_grid_hourly(feeds.grid_responses))

    def write_frames() -> DataFrame:
        frames_df = materialize(inference_frames(feeds, grid_df).drop("as_of"))
        write_snapshot(frames_df, output_path, "inference_frames")
        return frames_df

    inference_df, *_ = run_concurrently(
        spark,
        [
            write_frames,
            lambda: write_snapshot(grid_columns(grid_df), output_path, "grid_feeds"),
            lambda: write_table(
                skipped_responses(grid_df), output_path, "skipped_responses"
            ),
            lambda: write_table(run_health(feeds, grid_df), output_path, "run_health"),
        ],
    )
    return inference_df


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features for each run's inference frame, keeping incomplete rows."""
    return live_features(read_live_feeds(spark, data_dir)).drop("as_of")


def scoring_input(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each run's history and forecast rows with exactly a trained model's ``features``."""
    scoring_df = scoring_rows(read_live_feeds(spark, data_dir), features)
    return scoring_df.select("run_id", "segment", "ts", *features)


def aggregate_grid_hourly(responses_df: DataFrame) -> DataFrame:
    """Compute each dataset's mean and ``has_<dataset>`` flag per run and hour that has records."""
    aggregates = []
    for code, name in GRID_DATASETS.items():
        matches_dataset = col("dataset_code") == code
        aggregates.append(avg(when(matches_dataset, col("value"))).alias(name))
        aggregates.append(bool_or(matches_dataset).alias(f"has_{name}"))
    return aggregate_grid_records(responses_df, RUNS.keys, *aggregates)


def grid_columns(hours: DataFrame) -> DataFrame:
    """Add the missing hours within any one dataset's range to ``aggregate_grid_hourly`` output.

    Nuclear output has no forecast, so it is forward-filled.
    """
    ts = col("ts")
    series = RUNS.measured(hours, dense_size())
    in_range = [
        (col(f"first_{n}") < ts) & (ts <= col(f"last_{n}")) for n in GRID_MEASURES
    ]
    sparse_df = _with_feed_ranges(
        hours.filter(ts.isNotNull()), series, GRID_MEASURES
    ).select("run_id", "ts", *GRID_MEASURES, greatest(*in_range).alias("spanned"))
    dense_df = add_missing_steps(sparse_df, series, bridged=col("spanned")).drop(
        "spanned"
    )
    return forward_fill(dense_df, series, [NUCLEAR])


def weather_hours(forecasts_df: DataFrame) -> DataFrame:
    """Average each signal per run and hour with data, using each timestamp's first non-null value."""
    deduplicated_df = forecasts_df.groupBy("run_id", "ts").agg(
        *[
            min_by(value, when(value.isNotNull(), col("seq"))).alias(name)
            for name, value in weather_signals().items()
        ]
    )
    return resample_hourly(
        deduplicated_df,
        RUNS.keys,
        *[avg(name).alias(name) for name in WEATHER_MEASURES],
    )


def hourly_run_prices(runs: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Return the mean ``price`` per run and hour that has a quote within the run's price window.

    Quotes are aggregated before the join with runs. The window ends on the hour, so its last
    hour includes only quotes timestamped exactly at the window end.
    """
    is_on_the_hour = col("ts") == truncate_to_hour("ts")
    hourly_df = resample_hourly(
        quotes_df,
        RUNS.keys,
        F.min("ts").alias("first_quote"),
        avg(finite_or_null(PRICE)).alias("hour_mean"),
        avg(when(is_on_the_hour, finite_or_null(PRICE))).alias("opening_mean"),
    )
    windows_df = runs.select(
        "run_id",
        run_bound("price_start").alias("start"),
        run_bound("fetch_end").alias("end"),
    )
    price = when(col("ts") < col("end"), col("hour_mean")).otherwise(
        col("opening_mean")
    )
    return (
        hourly_df.join(windows_df, "run_id")
        .filter(col("first_quote").between(col("start"), col("end")))
        .select("run_id", "ts", price.alias(PRICE))
    )


def build_run_spine(runs: DataFrame) -> DataFrame:
    """Generate one row per hour from each run's price window start to its horizon end."""
    return repartition_for_fanout(runs, "run_id").select(
        "run_id",
        run_bound("history_start").alias("history_start"),
        explode(hour_range(run_bound("price_start"), run_bound("fetch_end"))).alias(
            "ts"
        ),
    )


def inference_frames(feeds: LiveFeeds, grid_df: DataFrame | None = None) -> DataFrame:
    """Return the nine measures per run and hour, with the run's ``zone`` and ``as_of``.

    A frame covers the 264 planned hours plus the earlier prices needed for lag features. Runs
    without prices are dropped. Pass ``grid_df`` to reuse the output of ``aggregate_grid_hourly``.

    The sparse feeds are aligned to the run's time spine and then filled. This needs a single
    shuffle, and an outlier timestamp adds one row instead of every hour up to it.
    """
    grid_df = (
        aggregate_grid_hourly(feeds.grid_responses) if grid_df is None else grid_df
    )
    prices_df = hourly_run_prices(feeds.runs, feeds.price_quotes).withColumn(
        "has_price", lit(True)
    )
    weather_df = weather_hours(feeds.weather_forecasts).withColumn(
        "has_weather", lit(True)
    )
    inputs_df = materialize(
        union_tables([weather_df, grid_df.dropna(subset=["ts"]).drop("skipped")])
    )
    spine_df = build_run_spine(feeds.runs)
    # A run has its spine rows even if every feed is empty, and its prices fall within the spine.
    series = RUNS.measured(union_tables([spine_df, inputs_df]))
    aligned_df = align_time_series([spine_df, prices_df, inputs_df], series)
    with_ranges_df = _with_feed_ranges(
        aligned_df, series, ["price", "weather", *GRID_MEASURES]
    )
    flagged_df = with_ranges_df.withColumns(_frame_range_conditions())
    filled_df = interpolate(
        flagged_df, series, WEATHER_MEASURES, fill_leading=False, by_time=True
    )
    return (
        forward_fill(filled_df, series, [NUCLEAR])
        .filter("framed")
        .join(feeds.runs, "run_id")
        .selectExpr(
            *("run_id", "zone", "as_of", "ts", PRICE),
            *[
                f"IF(weather_applies, {name}, NULL) AS {name}"
                for name in WEATHER_MEASURES
            ],
            *[f"IF(grid_applies, {name}, NULL) AS {name}" for name in GRID_MEASURES],
        )
    )


def live_features(feeds: LiveFeeds) -> DataFrame:
    """Add features to the inference frames. Unlike in training, nuclear output is not lagged."""
    return add_features(inference_frames(feeds), WINDOWED_RUNS)


def scoring_rows(feeds: LiveFeeds, features: Sequence[str] = FEATURES) -> DataFrame:
    """Materialize the rows to score, with ``segment``, ``real_price`` and market ``drivers``.

    History runs from a week before the run's day to ``as_of``, and the forecast from ``as_of`` to
    the end of the third day; a row exactly at ``as_of`` is in both. A feature is missing if the
    frames have no such column, or if it is an input measure that is null for the entire run.
    Missing features are filled with 0 and logged as a warning. Other nulls are preserved.
    """
    frames_df = live_features(feeds)
    missing_cols = [name for name in features if name not in frames_df.columns]
    optional_cols = [
        name for name in features if name in (*INPUT_MEASURES, *missing_cols)
    ]
    ts, as_of = col("ts"), col("as_of")
    all_null_exprs = [
        f"IF(count(`{c}`) OVER (PARTITION BY run_id) = 0, '{c}', NULL)"
        for c in optional_cols
    ]
    missing_features = expr(
        f"CAST(array({', '.join(all_null_exprs)}) AS array<string>)"
    )
    zero_fill_exprs = {
        c: expr(f"IF(array_contains(absent, '{c}'), 0, `{c}`)") for c in optional_cols
    }
    drivers = struct(
        *[col(feature).alias(name) for name, feature in MARKET_DRIVERS.items()]
    )
    segments = (
        when(ts < as_of, lit(["history"]))
        .when(ts > as_of, lit(["forecast"]))
        .otherwise(lit(["history", "forecast"]))
    )
    scoring_df = materialize(
        frames_df.withColumns({name: lit(None).cast("double") for name in missing_cols})
        .withColumns({"absent": missing_features, "drivers": drivers})
        .filter(ts.between(run_bound("history_start"), run_bound("scoring_end")))
        .withColumns(zero_fill_exprs)
        .withColumn("segment", explode(segments))
        .selectExpr(
            *("run_id", "zone", "as_of", "segment", "ts", "absent", "drivers"),
            f"{PRICE} AS real_price",
            *[f"CAST(`{name}` AS DOUBLE)" for name in features],
        )
    )
    _warn_missing_features(scoring_df)
    return scoring_df.drop("absent")


def run_health(feeds: LiveFeeds, hours: DataFrame) -> DataFrame:
    """Build the ``fetch_health`` report from the feeds and ``aggregate_grid_hourly`` output."""

    def count_available_feeds(columns: Iterable[Column]) -> Column:
        return sum((count(column) > 0).cast("int") for column in columns)

    timestamped_values = (
        when(col("ts").isNotNull(), col(name)) for name in GRID_MEASURES
    )
    grid_stats_df = hours.groupBy("run_id").agg(
        count_available_feeds(timestamped_values).alias("grid_feeds"),
        count("skipped").alias("failed_responses"),
    )
    weather_stats_df = feeds.weather_forecasts.groupBy("run_id").agg(
        count_available_feeds(weather_signals().values()).alias("weather_signals")
    )
    price_stats_df = (
        hourly_run_prices(feeds.runs, feeds.price_quotes)
        .groupBy("run_id")
        .agg(
            count_hours_inclusive(F.min("ts"), F.max("ts")).alias("price_hours"),
            F.max("ts").alias("latest_price_ts"),
        )
    )
    count_cols = ["grid_feeds", "weather_signals", "failed_responses", "price_hours"]
    unpriced_hours = epoch_hour(run_bound("fetch_end")) - epoch_hour("latest_price_ts")
    status = (
        when(col("price_hours") == 0, "failed")
        .when(col("grid_feeds") + col("weather_signals") == len(INPUT_MEASURES), "ok")
        .otherwise("degraded")
    )
    return (
        feeds.runs.join(grid_stats_df, "run_id", "left")
        .join(weather_stats_df, "run_id", "left")
        .join(price_stats_df, "run_id", "left")
        .fillna(0, count_cols)
        .select(
            "run_id",
            "zone",
            *count_cols,
            "latest_price_ts",
            run_bound("fetch_end").alias("horizon_end"),
            unpriced_hours.cast("int").alias("unpriced_hours"),
            status.alias("status"),
        )
    )


def _with_feed_ranges(
    hours: DataFrame, runs: Series, feeds: Sequence[str]
) -> DataFrame:
    """Add ``first_<feed>`` and ``last_<feed>``, the run's min and max ``ts`` with ``has_<feed>``."""
    range_exprs = {
        f"{prefix}_{feed}": expr(f"{agg_func}(IF(has_{feed}, ts, NULL))")
        for feed in feeds
        for prefix, agg_func in (("first", "min"), ("last", "max"))
    }
    return add_series_aggregates(hours, runs, **range_exprs)


def _frame_range_conditions() -> dict[str, Column]:
    """Return conditions for whether an hour is in the frame and weather and grid values apply."""
    in_window = "ts >= history_start"
    # Earlier nuclear output is forward-filled only once some dataset has covered a planned hour.
    has_coverage = " OR ".join(
        f"first_{n} <= ts AND history_start <= last_{n}" for n in GRID_MEASURES
    )
    conditions = {
        "framed": f"first_price IS NOT NULL AND {in_window} OR ts BETWEEN first_price AND last_price",
        "weather_applies": f"{in_window} AND ts <= last_weather",
        "grid_applies": f"{in_window} AND ({has_coverage})",
    }
    return {name: expr(condition) for name, condition in conditions.items()}


def _warn_missing_features(scoring_df: DataFrame) -> None:
    per_run_df = scoring_df.filter(col("ts") == run_bound("scoring_end"))
    missing_df = per_run_df.select(explode("absent").alias("feature")).dropna()
    for feature, run_count in missing_df.groupBy("feature").count().collect():
        log.warning("%s is absent from %d runs and is scored as 0", feature, run_count)
