"""Model tests on synthetic data with a nonlinear residual demand effect and a weekend discount."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from spotcast.market import FEATURES
from spotcast.models import boosting
from spotcast.models.boosting import Booster, TreeParams
from spotcast.models.evaluation import mean_absolute_error, with_permuted_column
from spotcast.models.splits import repartition_deterministically
from spotcast.storage import materialize, read_text, write_text
from tests.support import as_pandas, assert_same_rows

PARAMS = TreeParams(rounds=6, learning_rate=0.1, max_depth=3, row_fraction=0.8)


@pytest.fixture(scope="module")
def planted(spark):
    """Return training and holdout DataFrames with one constant feature and a few price outliers."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({name: rng.normal(size=1500) for name in FEATURES})
    pdf = pdf.assign(month=5, is_weekend=rng.integers(0, 2, 1500), zone="A")
    pdf["ts"] = pd.date_range("2025-01-01", periods=1500, freq="h", tz="UTC")
    pdf["price"] = 50 + 40 * np.tanh(pdf.residual_demand) - 15 * pdf.is_weekend
    pdf.loc[:1000:250, "price"] += 200
    splits = pdf[:1200], pdf[1200:]
    return [materialize(spark.createDataFrame(split).coalesce(2)) for split in splits]


@pytest.fixture(scope="module")
def booster(planted):
    """Return a ``Booster`` built from the synthetic training and holdout data."""
    return Booster(*planted)


def model_mae(model, df) -> float:
    """Return the model's mean absolute error on ``df``."""
    return model.predict(df).agg(mean_absolute_error("pred_price")).first()[0]


def test_partition_count_and_trees_are_independent_of_cluster_size(
    planted, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 300)
    results = set()
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        trees = Booster(planted[0]).fit(replace(PARAMS, rounds=2)).trees
        num_partitions = repartition_deterministically(
            planted[0], 1200, 300
        ).rdd.getNumPartitions()
        results.add((num_partitions, trees.toDebugString.split("\n", 1)[1]))
    assert [num_partitions for num_partitions, _ in results] == [4]


def test_trees_respect_leaf_and_depth_limits(booster):
    trees = booster.fit(
        replace(PARAMS, rounds=2, max_depth=9, num_leaves=20)
    ).trees.trees
    assert all(4 < (tree.numNodes + 1) / 2 <= 20 and tree.depth <= 9 for tree in trees)


def test_each_repeat_is_an_independent_full_permutation(spark):
    df = spark.range(400).selectExpr(
        "string(id div 200) zone", "timestamp_seconds(id) ts", "id"
    )
    permuted = as_pandas(with_permuted_column(df, 400, "id", repeats=3, seed=42))
    permutations = permuted.pivot(index="id", columns="repeat", values="donated")
    assert all(sorted(permutations[repeat]) == list(range(400)) for repeat in (1, 2, 3))
    assert (permutations.reset_index().corr().abs() - np.eye(4) < 0.15).all(axis=None)
    assert_same_rows(
        with_permuted_column(df.repartition(3), 400, "id", 3, 42), permuted
    )
