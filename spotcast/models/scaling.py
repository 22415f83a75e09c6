"""What every model keeps of its fitting rows: the feature order, and means and scales."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, posexplode

from spotcast.functions.numbers import to_double_array
from spotcast.market import FEATURES, PRICE
from spotcast.operators.correlation import population_stddev
from spotcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


class NoFittingRowsError(ValueError):
    """There are no rows to fit on."""


def empty_if_no_training_data(schema: str) -> Callable:
    """Make a query give no rows of this schema, instead of failing, if it has nothing to fit on."""

    def decorate(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(query)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return query(spark, *arguments, **options)
            except NoFittingRowsError as error:
                log.warning("%s gives no rows: %s", query.__name__, error)
                return create_local_dataframe(spark, [], schema)

        return guarded

    return decorate


@dataclass(frozen=True)
class Scaling:
    """Means and population deviations of the features and the price over ``rows`` fitting rows."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    price_mean: float
    price_deviation: float
    rows: int

    @classmethod
    def of_moments(
        cls,
        features: Sequence[str],
        rows: int,
        means: list[float],
        deviations: list[float],
    ) -> "Scaling":
        """From the moments of the features followed by those of the price."""
        return cls(
            list(features), means[:-1], deviations[:-1], means[-1], deviations[-1], rows
        )

    @property
    def scales(self) -> list[float]:
        """The deviations, with 1 for a constant feature."""
        return [deviation or 1.0 for deviation in self.deviations]

    def imputed(self) -> list[str]:
        """SQL for the features in training order, each null replaced by the feature's mean."""
        pairs = zip(self.features, self.means, strict=True)
        return [f"coalesce(`{name}`, double('{mean}'))" for name, mean in pairs]

    def z_scores(self) -> list[str]:
        """SQL for the imputed features, standardised."""
        terms = zip(self.imputed(), self.means, self.scales, strict=True)
        return [
            f"({value} - double('{mean}')) / double('{scale}')"
            for value, mean, scale in terms
        ]


class PriceModel(Protocol):
    """A fitted model. It picks its features by name, so column order and extras do not matter."""

    scaling: Scaling

    def predict(self, rows: DataFrame, output: str = "pred_price") -> DataFrame:
        """Add the predicted price in EUR/MWh to every row, also to those with null features."""


def fit_scaling(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaling:
    """Measure the fitting rows in one pass."""
    # Long form keeps the aggregate narrow enough for generated code.
    columns = sorted(
        rows.select(
            posexplode(to_double_array([*features, PRICE])).alias("index", "value")
        )
        .groupBy("index")
        .agg(count("*"), avg("value"), population_stddev("value"))
        .collect()
    )
    if not columns:
        raise NoFittingRowsError("There are no feature rows to fit on")
    _, counts, means, deviations = map(list, zip(*columns, strict=True))
    return Scaling.of_moments(features, counts[0], means, deviations)
