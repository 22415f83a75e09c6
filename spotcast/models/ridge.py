"""Ridge regression on standardised features, solved in closed form from single-pass covariances."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, expr

from spotcast.market import FEATURES, PRICE
from spotcast.models.algebra import solve_ridge
from spotcast.models.scaling import NoFittingRowsError, Scaling
from spotcast.operators.correlation import covariance_matrix
from spotcast.sources.tables import create_local_dataframe

RIDGE_ALPHA = 1.0


@dataclass(frozen=True)
class RidgeModel:
    """Predicts the mean price plus a weighted sum of z-scores."""

    scaling: Scaling
    coefficients: Sequence[float]
    alpha: float

    def predict(self, df: DataFrame, output: str = "pred_price") -> DataFrame:
        """Add the predicted price to every row."""
        pairs = zip(self.scaling.z_scores(), self.coefficients, strict=True)
        terms = " + ".join(
            f"{z_score} * double('{weight}')" for z_score, weight in pairs
        )
        return df.withColumn(output, expr(terms) + self.scaling.price_mean)


def fit_ridge(
    df: DataFrame, alpha: float = RIDGE_ALPHA, features: Sequence[str] = FEATURES
) -> RidgeModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""
    moments = covariance_matrix(df, [], [*features, PRICE]).collect()
    if not moments:
        raise NoFittingRowsError("There are no feature rows to fit on")
    [(count, means, stddevs, covariances)] = moments
    scaling = Scaling.of_moments(features, count, means, stddevs)
    return RidgeModel(
        scaling, solve_ridge(count, stddevs, covariances, alpha).tolist(), alpha
    )


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    alpha: float = RIDGE_ALPHA,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit one model per group, as a row of ``n``, ``intercept``, ``coefficients`` and scaling.

    Only a group's covariance matrix is sent to Python, never its rows.
    """

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = zip(
                batch["n"], batch["deviations"], batch.pop("covariances"), strict=True
            )
            yield batch.assign(
                coefficients=[solve_ridge(*group, alpha) for group in groups]
            )

    moments_df = covariance_matrix(df, keys, [*features, PRICE])
    schema = (
        f"{moments_df.drop('covariances').schema.toDDL()}, coefficients array<double>"
    )
    return moments_df.mapInPandas(solve, schema).withColumn(
        "intercept", element_at("means", -1)
    )


def fit_ridge_expanding_window(
    df: DataFrame,
    period: str,
    alpha: float = RIDGE_ALPHA,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """For each calendar ``period`` except the first, fit a model on all earlier rows.

    Returns one row per model, with the columns of ``fit_ridge_per_group``. Per-period moments are
    computed in one pass and then merged incrementally (Chan, Golub and LeVeque, 1983).
    """
    models, count, means, scatter = [], 0, 0.0, 0.0
    for moments in sorted(
        covariance_matrix(df, [period], [*features, PRICE]).collect()
    ):
        if count:
            stddevs = np.sqrt(np.diag(scatter) / count)
            # Zero out the spurious spread that rounding error in the means gives a constant column.
            stddevs[stddevs <= 1e-12 * np.abs(means)] = 0
            coefficients = solve_ridge(count, stddevs, scatter / count, alpha)
            models.append(
                (moments[period], count, means, stddevs, coefficients, means[-1])
            )
        mean_delta = np.array(moments.means) - means
        weight = moments.n / (count + moments.n)
        scatter += moments.n * np.array(moments.covariances)
        scatter += count * weight * np.outer(mean_delta, mean_delta)
        count = count + moments.n
        means = means + weight * mean_delta
    return create_local_dataframe(
        df.sparkSession,
        models,
        f"{df.select(period).schema.toDDL()}, n bigint, means array<double>, "
        "deviations array<double>, coefficients array<double>, intercept double",
    )


def group_prediction(features: Sequence[str] = FEATURES) -> Column:
    """Return the prediction expression for rows joined to their ``fit_ridge_per_group`` model."""
    terms = [
        f"coalesce(try_divide(`{name}` - means[{i}], deviations[{i}]) * coefficients[{i}], 0)"
        for i, name in enumerate(features)
    ]
    return expr(" + ".join(["intercept", *terms]))
