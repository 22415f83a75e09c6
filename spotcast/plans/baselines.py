"""Chronological data split and baseline models used to benchmark tuned models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, lit, try_divide, when

from spotcast.market import FEATURES, PRICE, TEST_START, VALIDATION_START
from spotcast.models.evaluation import (
    leaderboard,
    mean_absolute_error,
    compute_residuals,
)
from spotcast.models.ridge import (
    RIDGE_ALPHA,
    RidgeModel,
    fit_ridge,
    fit_ridge_per_group,
    group_prediction,
)
from spotcast.models.scaling import (
    NoFittingRowsError,
    empty_if_no_training_data,
    fit_scaling,
)
from spotcast.models.splits import Splits
from spotcast.models.store import load_model, save_model
from spotcast.models.tracking import log_test_errors
from spotcast.operators.combine import join_summary, add_series_aggregates
from spotcast.operators.features import training_features
from spotcast.operators.series import ZONES
from spotcast.sources.tables import (
    double_fields,
    read_features,
    read_hourly_series,
    create_local_dataframe,
)
from spotcast.storage import resolve_output_dir, write_table

BASELINES = ("mean", "persistence", "ridge")
BASELINE_PARAMS = {
    "mean": {"fitted_on": "train"},
    "persistence": {"lag_rows": 24},
    "ridge": {"alpha": RIDGE_ALPHA},
}

_TERMS_SCHEMA = (
    "term string, position int, coefficient double, mean double, scale double"
)


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_start: str = VALIDATION_START,
    test_start: str = TEST_START,
) -> DataFrame:
    """Write the features to ``splits``, partitioned by split, and summarize each split per zone."""
    features = training_features(read_hourly_series(spark, data_dir))
    splits_df = write_table(
        Splits(features, validation_start, test_start).labelled,
        resolve_output_dir(spark, "chronological_split", output_dir),
        "splits",
        partition_by="split",
    )
    return splits_df.groupBy("zone", "split").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg(PRICE).alias("mean_price"),
    )


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's test MAE for its training mean and for 24-row-lag persistence."""
    hourly_df = read_hourly_series(spark, data_dir)
    zones = ZONES.measured(hourly_df)
    splits_df = Splits(training_features(hourly_df, zones)).labelled
    train_mean = avg(when(col("split") == "train", col(PRICE)))
    mae_mean, mae_persistence = map(mean_absolute_error, ("mean", "price_lag_24"))
    return (
        add_series_aggregates(splits_df, zones, mean=train_mean)
        .filter(col("split") == "test")
        .groupBy("zone")
        .agg(
            count("*").alias("test_rows"),
            first("mean").alias("train_mean"),
            mae_mean.alias("mae_mean"),
            mae_persistence.alias("mae_persistence"),
            (1 - try_divide(mae_persistence, mae_mean)).alias("improvement"),
        )
    )


@empty_if_no_training_data(
    f"zone string, ts timestamp, split string, {double_fields([PRICE, *FEATURES])}"
)
def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert features in all splits to z-scores using pooled train and validation statistics."""
    splits = Splits(read_features(spark, data_dir))
    z_scores = zip(FEATURES, fit_scaling(splits.fitting).z_scores(), strict=True)
    z_score_exprs = [f"{z_score} AS {name}" for name, z_score in z_scores]
    return splits.labelled.selectExpr("zone", "ts", "split", PRICE, *z_score_exprs)


@empty_if_no_training_data(_TERMS_SCHEMA)
def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled ridge intercept and each feature's coefficient, mean and scale."""
    model = ridge_baseline(read_hourly_series(spark, data_dir))
    scaling = model.scaling
    positions = range(1, len(scaling.features) + 1)
    columns = (
        scaling.features,
        positions,
        model.coefficients,
        scaling.means,
        scaling.scales,
    )
    terms = [
        ("intercept", 0, scaling.price_mean, None, None),
        *zip(*columns, strict=True),
    ]
    return create_local_dataframe(spark, terms, _TERMS_SCHEMA)


@empty_if_no_training_data(
    "zone string, ts timestamp, price double, pred_price double, residual double"
)
def ridge_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge baseline's predictions and residuals on the test split."""
    splits = Splits(read_features(spark, data_dir))
    return compute_residuals(fit_ridge(splits.fitting), splits.test)


@empty_if_no_training_data(
    "zone string, fit_rows bigint, test_rows bigint, intercept double, "
    "residual_demand_coefficient double, test_mae double, pooled_test_mae double"
)
def ridge_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per zone and compare its test MAE with the pooled model's."""
    splits = Splits(read_features(spark, data_dir))
    test_df = fit_ridge(splits.fitting).predict(splits.test, "pooled")
    demand_coefficient = col("coefficients")[FEATURES.index("residual_demand")]
    return (
        join_summary(
            test_df, fit_ridge_per_group(splits.fitting, ZONES.keys), ZONES.keys
        )
        .groupBy("zone")
        .agg(
            first("n").alias("fit_rows"),
            count("*").alias("test_rows"),
            first("intercept").alias("intercept"),
            first(demand_coefficient).alias("residual_demand_coefficient"),
            mean_absolute_error(group_prediction()).alias("test_mae"),
            mean_absolute_error("pooled").alias("pooled_test_mae"),
        )
    )


@empty_if_no_training_data(
    "model string, test_rows bigint, test_mae double, improvement double, position int"
)
def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baselines by pooled test MAE and report their improvement over the mean baseline."""
    predictions = baseline_predictions(Splits(read_features(spark, data_dir)))
    return leaderboard(predictions, BASELINES, baseline="mean")


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the baselines' test MAE to ``run_metrics`` as one parent run and return its rows."""
    errors = dict(
        baseline_leaderboard(spark, data_dir).select("model", "test_mae").collect()
    )
    metrics_df = log_test_errors(
        spark, output_dir, "baselines", errors, BASELINE_PARAMS
    )
    return metrics_df.drop("logged_at")


@empty_if_no_training_data(
    "zone string, ts timestamp, pred_before double, pred_after double, feature_list string"
)
def model_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ridge baseline as ``model``, reload it, and score the test split with both.

    Input columns are reversed for the reloaded model to show that it uses its saved feature order.
    """
    splits = Splits(read_features(spark, data_dir))
    fitted = fit_ridge(splits.fitting)
    model_dir = f"{resolve_output_dir(spark, 'model_round_trip', output_dir)}/model"
    save_model(spark, fitted, model_dir)
    loaded = load_model(spark, model_dir)
    scored_df = fitted.predict(splits.test, "pred_before")
    return loaded.predict(
        scored_df.select(*reversed(scored_df.columns)), "pred_after"
    ).select(
        "zone",
        "ts",
        "pred_before",
        "pred_after",
        lit(",".join(loaded.scaling.features)).alias("feature_list"),
    )


def ridge_baseline(hours: DataFrame) -> RidgeModel:
    """Fit ridge on hourly series. Features have no lookahead, so test rows need not be read."""
    return fit_ridge(training_features(Splits(hours).fitting))


def baseline_predictions(splits: Splits) -> DataFrame:
    """Return the test split with ``pred_mean``, ``pred_persistence`` and ``pred_ridge`` added.

    The mean uses only the train split; ridge is fitted on both train and validation.
    """
    [train_mean] = splits.train.agg(avg(PRICE)).first()
    if train_mean is None:
        raise NoFittingRowsError("There are no feature rows in the train split")
    naive_preds = {
        "pred_mean": lit(train_mean),
        "pred_persistence": col("price_lag_24"),
    }
    return fit_ridge(splits.fitting).predict(
        splits.test.withColumns(naive_preds), "pred_ridge"
    )
