"""Backtests that validate serving and retraining assumptions against historical actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    trunc,
    try_divide,
    when,
)

from spotcast.functions.clock import (
    add_hours,
    hour_range,
    truncate_to_hour,
    local_date,
    run_bound,
)
from spotcast.market import FEATURES
from spotcast.models.evaluation import mean_absolute_error
from spotcast.models.ridge import fit_ridge_expanding_window, group_prediction
from spotcast.operators.combine import join_summary, asof_join
from spotcast.operators.resample import resample_hourly
from spotcast.operators.series import ZONES
from spotcast.plans.history import history_features, zone_hours
from spotcast.plans.live_frames import live_features
from spotcast.session import run_concurrently
from spotcast.sources.raw_rows import parse_grid
from spotcast.sources.tables import (
    read_features,
    read_history,
    read_live_feeds,
    read_table,
)
from spotcast.storage import materialize


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare serving and training feature values for the same hours, per zone and feature."""
    feature_values = array(*FEATURES).cast("array<double>")
    training, serving = run_concurrently(
        spark,
        [
            lambda: history_features(zone_hours(read_history(spark, data_dir))),
            lambda: live_features(read_live_feeds(spark, data_dir)),
        ],
    )
    serving_value = col("served")
    training_value = when(serving_value.isNotNull(), col("training")[col("index")])
    return (
        serving.select("zone", "ts", feature_values.alias("serving"))
        .join(
            training.select("zone", "ts", feature_values.alias("training")),
            ["zone", "ts"],
        )
        .select(
            "zone", "training", posexplode_outer("serving").alias("index", "served")
        )
        .groupBy("zone", "index")
        .agg(
            count(serving_value).alias("pairs"),
            count_if(serving_value.isNull()).alias("serving_nulls"),
            avg(serving_value).alias("serving_mean"),
            avg(training_value).alias("training_mean"),
            avg(F.abs(serving_value - training_value)).alias("mean_abs_difference"),
        )
        .withColumn("index", lit(list(FEATURES))[col("index")])
        .withColumnRenamed("index", "feature")
    )


def nuclear_persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's last available nuclear output with the actuals over its horizon."""
    runs = read_table(spark, data_dir, "fetch_runs")
    readings = read_table(spark, data_dir, "grid_readings").filter(
        col("feed") == "nuclear"
    )
    actuals = materialize(
        resample_hourly(
            parse_grid(readings), ZONES.keys, avg("value").alias("mw")
        ).dropna(subset=["mw"])
    )

    run_cutoffs = runs.withColumn("ts", add_hours(truncate_to_hour("as_of"), -1))
    known_output = actuals.selectExpr(
        "zone", "ts", "ts AS known_ts", "mw AS persisted_mw"
    )
    horizon = hour_range(truncate_to_hour("as_of"), run_bound("scoring_end"))
    return (
        run_cutoffs.join(asof_join(run_cutoffs, known_output, ZONES), ["zone", "ts"])
        .withColumn("ts", explode(horizon))
        .filter(col("ts") >= col("as_of"))
        .join(actuals, ["zone", "ts"], "left")
        .groupBy("run_id", "zone", "known_ts", "persisted_mw")
        .agg(
            count("mw").alias("actual_hours"),
            avg(F.abs(col("mw") - col("persisted_mw"))).alias("mae_mw"),
        )
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge MAE per zone and local month, refitting on all earlier months of all zones.

    Also report the MAE of two baselines: the training mean and the price lagged by 24 rows.
    """
    df = read_features(spark, data_dir).withColumn(
        "month_start", trunc(local_date("ts"), "MM")
    )
    return (
        join_summary(df, fit_ridge_expanding_window(df, "month_start"), ["month_start"])
        .groupBy("zone", "month_start", col("n").alias("fit_rows"))
        .agg(
            count("*").alias("test_rows"),
            mean_absolute_error(group_prediction()).alias("mae_ridge"),
            mean_absolute_error("intercept").alias("mae_mean"),
            mean_absolute_error("price_lag_24").alias("mae_persistence"),
        )
        .withColumn("improvement", 1 - try_divide("mae_ridge", "mae_mean"))
    )
