"""Feature definitions shared by model training and live scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, pmod, try_divide, unix_micros

from spotcast.functions.clock import HOUR_MICROS, calendar_fields
from spotcast.market import (
    CALENDAR_FEATURES,
    CONSUMPTION,
    FEATURES,
    NUCLEAR,
    PRICE,
    SOLAR,
    WIND,
)
from spotcast.operators.series import (
    ZONES,
    Series,
    apply_row_window,
    apply_time_window,
    trailing_mean,
)

# Lags and window sizes are in rows, which equal hours when a series has no gaps.
PRICE_LAGS = (24, 168)
ROLLING_ROWS = 6
NUCLEAR_TRAINING_LAG = 72

FEATURE_TABLE_SCHEMA = "zone string, ts timestamp, " + ", ".join(
    f"{name} {'int' if name in CALENDAR_FEATURES else 'double'}"
    for name in (PRICE, *FEATURES)
)


def add_features(hours: DataFrame, series: Series, nuclear_lag: int = 0) -> DataFrame:
    """Add the eleven derived features to the nine measures, keeping every row.

    ``nuclear_lag`` lags nuclear output by that many rows before total supply is computed. The
    result has passthrough columns first, then price, then the features in order.
    """

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **{
                f"price_lag_{lag}": F.lag(PRICE, lag).over(window) for lag in PRICE_LAGS
            },
            NUCLEAR: (
                F.lag(NUCLEAR, nuclear_lag).over(window)
                if nuclear_lag
                else col(NUCLEAR)
            ),
            "wind_forecast_roll_6h": trailing_mean(WIND, ROLLING_ROWS, window),
            "consumption_forecast_roll_6h": trailing_mean(
                CONSUMPTION, ROLLING_ROWS, window
            ),
        }

    supply = col(NUCLEAR) + col(WIND) + col(SOLAR)
    demand = col(CONSUMPTION)
    passthrough_cols = [
        name for name in hours.columns if name not in (PRICE, *FEATURES)
    ]
    return (
        apply_row_window(
            hours, series, max(*PRICE_LAGS, nuclear_lag), build_window_features
        )
        .withColumns(
            {
                **calendar_fields("ts"),
                "total_cheap_supply": supply,
                "residual_demand": demand - supply,
                "supply_demand_ratio": try_divide(supply, demand + 1),
            }
        )
        .select(*passthrough_cols, PRICE, *FEATURES)
    )


def training_features(hours: DataFrame, series: Series = ZONES) -> DataFrame:
    """Build training features from hourly series, dropping rows with a null price or feature.

    Nuclear output has no forecast, so training uses its value from three days earlier.
    """
    # Avoid dropna: Spark would expand its single 20-column predicate for every mix of later aliases.
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in (PRICE, *FEATURES))
    return add_features(hours, series, NUCLEAR_TRAINING_LAG).filter(all_not_null)


def add_time_lags(
    df: DataFrame, series: Series, column: str, hours: Sequence[int]
) -> DataFrame:
    """Add ``<column>_lag_<n>h``, the value exactly n elapsed hours earlier, for each n."""

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        frames = {
            n: window.rangeBetween(-n * HOUR_MICROS, -n * HOUR_MICROS) for n in hours
        }
        return {
            f"{column}_lag_{n}h": first(column).over(frame)
            for n, frame in frames.items()
        }

    series = series.measured(df)
    # Lags only match rows at the same offset within the hour, so dense series can partition on it.
    with_phase_df = df.withColumn("_phase", pmod(unix_micros("ts"), lit(HOUR_MICROS)))
    subseries = series if series.short else series.split_by("_phase")
    return apply_time_window(with_phase_df, subseries, max(hours), build_lags).drop(
        "_phase"
    )
