"""Tests for ridge and the other baselines against a single-machine reference implementation."""

import json

import pandas as pd
import pytest

from spotcast.market import FEATURES
from spotcast.plans import backtests, baselines
from tests.brute_force import Ridge, to_local_time, split_rows
from tests.support import as_pandas, assert_same_rows


@pytest.fixture(scope="module")
def rows(sample_dir):
    """Return all feature rows with the pooled ridge model's predictions and residuals."""
    rows = split_rows(sample_dir)
    rows["pred_price"] = Ridge(rows.query("split != 'test'")).predict(rows)
    return rows.assign(residual=rows.price - rows.pred_price)


@pytest.fixture(scope="module")
def errors(rows):
    """Return the test MAE for each of the three baselines."""
    test = rows.query("split == 'test'")
    predictions = {
        "mean": rows.query("split == 'train'").price.mean(),
        "persistence": test.price_lag_24,
        "ridge": test.pred_price,
    }
    return pd.Series(
        {name: (test.price - pred).abs().mean() for name, pred in predictions.items()}
    )


def test_ridge_coefficients(spark, sample_dir, rows):
    model = Ridge(rows.query("split != 'test'"))
    expected = {
        "term": ["intercept", *FEATURES],
        "position": range(20),
        "coefficient": [model.intercept, *model.coefficients],
        "mean": [None, *model.means],
        "scale": [None, *model.scales],
    }
    assert_same_rows(
        baselines.ridge_coefficients(spark, sample_dir), pd.DataFrame(expected)
    )


def test_ridge_test_predictions(spark, sample_dir, rows):
    expected = rows.query("split == 'test'")[
        ["zone", "ts", "price", "pred_price", "residual"]
    ]
    assert_same_rows(baselines.ridge_test_predictions(spark, sample_dir), expected)


def test_ridge_per_zone(spark, sample_dir, rows, either_size):
    expected = []
    for zone, zone_rows in rows.groupby("zone"):
        train = zone_rows.query("split != 'test'")
        test = zone_rows.query("split == 'test'")
        model = Ridge(train)
        terms = model.intercept, model.coefficients["residual_demand"]
        errors = (
            test.price - model.predict(test)
        ).abs().mean(), test.residual.abs().mean()
        expected.append((zone, len(train), len(test), *terms, *errors))
    actual_df = baselines.ridge_per_zone(spark, sample_dir)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_leaderboard(spark, sample_dir, rows, errors):
    expected = {
        "model": errors.index,
        "test_rows": (rows.split == "test").sum(),
        "test_mae": errors,
        "improvement": 1 - errors / errors["mean"],
        "position": errors.rank(method="min"),
    }
    assert_same_rows(
        baselines.baseline_leaderboard(spark, sample_dir), pd.DataFrame(expected)
    )


def test_reloaded_model_gives_identical_predictions(spark, sample_dir, rows):
    test = rows.query("split == 'test'")
    expected = test[["zone", "ts"]].assign(
        pred_before=test.pred_price,
        pred_after=test.pred_price,
        feature_list=",".join(FEATURES),
    )
    actual = as_pandas(baselines.model_round_trip(spark, sample_dir))
    assert_same_rows(actual, expected)
    assert actual.pred_before.equals(actual.pred_after)


def test_split_partition_can_be_read_independently(spark, sample_dir, rows, tmp_path):
    baselines.chronological_split(spark, sample_dir, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/splits/split=val").count()
        == (rows.split == "val").sum()
    )


def test_walk_forward_backtest_trains_on_all_prior_months(spark, odd_dir):
    rows = split_rows(odd_dir)
    rows["month_start"] = to_local_time(rows.ts).dt.date.map(
        lambda day: day.replace(day=1)
    )
    folds = []
    for month in sorted(set(rows.month_start))[1:]:
        train, test = rows[rows.month_start < month], rows[rows.month_start == month]
        forecasts = (Ridge(train).predict(test), train.price.mean(), test.price_lag_24)
        for zone, prices in test.price.groupby(test.zone):
            errors = [
                (test.price - forecast)[prices.index].abs().mean()
                for forecast in forecasts
            ]
            improvement = 1 - errors[0] / errors[1]
            folds.append((zone, month, len(train), len(prices), *errors, improvement))
    actual_df = backtests.walk_forward_backtest(spark, odd_dir)
    assert_same_rows(
        actual_df, pd.DataFrame(folds, columns=actual_df.columns), tolerance=1e-6
    )
