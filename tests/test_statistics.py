"""Test quartiles, correlations and distributions against NumPy and hand-computed results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spotcast.operators import quantiles
from spotcast.operators.correlation import correlation_matrix, correlations_with
from spotcast.operators.distribution import density, histogram
from spotcast.operators.quantiles import box_statistics, describe
from spotcast.operators.series import ZONES, Series
from spotcast.plans import exploration
from spotcast.plans.history_sql import PARSED_GRID, PRICE_HOURLY
from spotcast.sources.tables import create_local_dataframe
from tests.support import (
    HOUR,
    as_pandas,
    parse_instant,
    data_dir,
    collect_rows,
    run_sql,
)


def create_series_df(spark, **values_by_zone):
    """Create a DataFrame with one hourly series per keyword, using the keyword as the zone."""
    rows = [
        (
            zone,
            parse_instant("2024-01-01") + n * HOUR,
            value if value is None else float(value),
        )
        for zone, values in values_by_zone.items()
        for n, value in enumerate(values)
    ]
    return create_local_dataframe(spark, rows, "zone string, ts timestamp, v double")


def test_describe_returns_exact_statistics(spark, either_size):
    rng = np.random.default_rng(3)
    values_by_zone = {
        "worked": [1, 2, 4, 10],
        "heavy_tail": rng.standard_cauchy(6002),
        "ties": rng.integers(0, 3, 3000),
        "two_clusters": np.concatenate([rng.random(1000), 1e6 + rng.random(1000)]),
    }
    summary_rows = collect_rows(
        describe(create_series_df(spark, **values_by_zone), ZONES, ["v"])
    )
    assert len(summary_rows) == len(values_by_zone)
    for zone, _, *actual in summary_rows:
        values = np.array(values_by_zone[zone], dtype=float)
        expected_quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = [len(values), values.mean(), values.std(ddof=1), *expected_quantiles]
        assert actual == pytest.approx(expected, rel=1e-9)


def test_std_is_zero_for_constant_series_and_null_for_single_value(spark):
    df = create_series_df(spark, constant=[0.1] * 999, single=[5]).repartition(7)
    summary_df = describe(df, ZONES, ["v"]).select("zone", "std", "median")
    assert collect_rows(summary_df, "zone") == [
        ("constant", 0.0, 0.1),
        ("single", None, 5.0),
    ]


def test_quartile_compression_limits_cardinality_of_large_series(spark, huge_data):
    df = create_series_df(spark, A=np.random.default_rng(4).normal(size=20_000))
    df, ranks = quantiles._compress_for_quartiles(
        df, Series(("zone",), short=False), ["v"]
    )
    assert df.select(ranks["v"]).distinct().count() <= quantiles.MAX_EXACT_VALUES


def test_box_statistics_clamp_whiskers_and_count_outliers(spark, either_size):
    df = create_series_df(
        spark, a=[1, 2, 3, 4, 100, None], b=[0, 100, 100, 100], c=[None]
    )
    assert collect_rows(box_statistics(df, ZONES, "v"), "zone") == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 4, 75, 100, 100, 75, 100, 1),
    ]


def test_correlations_handle_large_means_and_constant_columns(spark):
    values = np.random.default_rng(5).normal(size=500)
    df = create_series_df(spark, A=values).withColumns(
        {"far": 1e6 + col("v") + F.abs("v"), "flat": lit(0.1)}
    )
    columns = ["v", "far", "flat"]
    expected = np.corrcoef(values, values + abs(values))[0, 1]
    matrix = {
        (a, b): r
        for _, a, b, _, r in collect_rows(correlation_matrix(df, ["zone"], columns))
    }
    assert matrix["v", "far"] == matrix["far", "v"] == pytest.approx(expected, abs=1e-9)
    assert matrix["v", "v"] == matrix["far", "far"] == 1
    assert {pair for pair, r in matrix.items() if r is None} == {
        p for p in matrix if "flat" in p
    }
    corr_with_v = {
        name: r
        for _, name, r in collect_rows(correlations_with(df, ["zone"], columns, "v"))
    }
    assert corr_with_v == {
        "v": pytest.approx(1),
        "far": pytest.approx(expected),
        "flat": None,
    }


def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(
    spark, either_size
):
    df = create_series_df(spark, a=[0, 1 - 1e-12, 2, 3, 4, None], b=[7, 7], c=[None])
    assert collect_rows(histogram(df, ["zone"], "v", bins=4), "zone", "bin") == [
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 1),
        ("a", 3, 2, 3, 1),
        ("a", 4, 3, 4, 2),
        ("b", 1, 6.5, 6.75, 0),
        ("b", 2, 6.75, 7, 0),
        ("b", 3, 7, 7.25, 2),
        ("b", 4, 7.25, 7.5, 0),
    ]


def test_density_matches_brute_force_gaussian_kde(spark, either_size):
    values = np.append(np.random.default_rng(6).normal(size=2000).round(2), 80.0)
    actual = as_pandas(
        density(create_series_df(spark, A=values, flat=[1, 1]), ["zone"], "v")
    )
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    actual = actual.sort_values("point")
    assert set(actual.zone) == {"A"}
    np.testing.assert_allclose(actual.x, grid)
    np.testing.assert_allclose(
        actual.density, np.where(expected < 1e-12, 0, expected), rtol=1e-9
    )


def assert_summary_within_rank_tolerance(summary, values):
    """Assert that count, min and max match and each quartile is within the rank tolerance."""
    sorted_values, n = np.sort(values), len(values)
    assert (summary.n, summary.minimum, summary.maximum) == pytest.approx(
        (n, *sorted_values[[0, -1]])
    )
    for name, fraction in quantiles.QUARTILES.items():
        lower_bound = sorted_values[max(math.floor((fraction - 0.005) * n), 1) - 1]
        upper_bound = sorted_values[min(math.ceil((fraction + 0.005) * n) + 1, n) - 1]
        assert lower_bound - 1e-9 <= summary[name] <= upper_bound + 1e-9


def test_approximate_reading_quartiles_are_within_tolerance(spark):
    input_dir = data_dir("sf0.01")
    actual = as_pandas(exploration.describe_readings_approx(spark, input_dir))
    actual = actual.set_index(["zone", "feed"])
    feed_groups = (
        as_pandas(run_sql(PARSED_GRID, input_dir))
        .dropna()
        .groupby(["zone", "feed"])
        .value
    )
    assert len(actual) == feed_groups.ngroups
    for key, values in feed_groups:
        assert_summary_within_rank_tolerance(actual.loc[key], values)
        assert list(actual.loc[key, ["mean", "std"]]) == pytest.approx(
            [values.mean(), values.std()]
        )


def test_approximate_price_cycles_are_within_tolerance(spark):
    input_dir = data_dir("sf0.01")
    actual = as_pandas(exploration.price_cycles_approx(spark, input_dir)).set_index(
        ["cycle", "bucket"]
    )
    prices = as_pandas(run_sql(PRICE_HOURLY, input_dir)).dropna()
    local_dt = prices.ts.dt.tz_localize("UTC").dt.tz_convert("Europe/Helsinki").dt
    expected = {
        (cycle, bucket): values
        for cycle in ("hour", "weekday", "month")
        for bucket, values in prices.price.groupby(getattr(local_dt, cycle))
    }
    assert set(actual.index) == set(expected)
    for key, values in expected.items():
        assert_summary_within_rank_tolerance(actual.loc[key], values)
