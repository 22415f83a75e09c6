"""Resampling of irregular time series to a fixed frequency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lag,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from spotcast.functions.clock import (
    HOUR_MICROS,
    add_hours,
    truncate_to_hour,
    count_hours_inclusive,
    local_date,
)
from spotcast.operators.series import Series, apply_row_window
from spotcast.session import repartition_for_fanout

# An outlier date can create a gap of centuries, so gaps are exploded in strides of this many steps.
_STRIDE_STEPS = 10_000


def resample_hourly(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by series and hour, dropping rows with a null ``ts``."""
    # Filter on an aggregate after grouping so that Spark does not parse each timestamp twice.
    return (
        df.groupBy(*keys, truncate_to_hour("ts").alias("_hour"))
        .agg(*aggregates, F.count("ts").alias("_timed"))
        .filter(col("_timed") > 0)
        .drop("_timed")
        .withColumnRenamed("_hour", "ts")
    )


def add_missing_steps(
    df: DataFrame, series: Series, step_hours: int = 1, bridged: Column | None = None
) -> DataFrame:
    """Insert a row of nulls for each missing time step within a resampled series' time range.

    If ``bridged`` is given, only gaps before rows that satisfy that condition are filled.
    """
    series = series.measured(df, dense_size(step_hours))
    previous_ts = (
        col("_previous") if bridged is None else when(bridged, col("_previous"))
    )
    # Use microseconds because a timestamp sequence does calendar arithmetic for every row.
    ts_micros = unix_micros("ts")
    step_micros = step_hours * HOUR_MICROS
    first_step = coalesce(unix_micros(previous_ts) + step_micros, ts_micros)
    stride_end = least(col("_stride") + (_STRIDE_STEPS - 1) * step_micros, ts_micros)
    is_original_row = col("_step") == ts_micros
    value_cols = [name for name in df.columns if name not in (*series.keys, "ts")]
    lagged_df = apply_row_window(
        df, series, 1, lambda window: {"_previous": lag("ts").over(window)}
    )
    strides_df = lagged_df.withColumn(
        "_stride",
        explode(sequence(first_step, ts_micros, lit(_STRIDE_STEPS * step_micros))),
    )
    if not series.short:
        strides_df = repartition_for_fanout(strides_df, *series.keys, "_stride")
    steps = explode(sequence("_stride", stride_end, lit(step_micros)))
    return strides_df.withColumn("_step", steps).select(
        *series.keys,
        timestamp_micros("_step").alias("ts"),
        *[when(is_original_row, col(name)).alias(name) for name in value_cols],
    )


def dense_size(step_hours: int = 1) -> Column:
    """Return an aggregate that estimates a series' row count after ``add_missing_steps``."""
    return count_hours_inclusive(F.min("ts"), F.max("ts")) / step_hours


def daily_means(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the non-null ``hours`` count and ``mean`` per local ``day``, including empty days."""
    daily_df = df.groupBy(*keys, local_date("ts").cast("timestamp").alias("ts")).agg(
        F.count(column).alias("hours"), avg(column).alias("mean")
    )
    # A daily series has at most 366 rows per year, so it can be treated as short.
    return add_missing_steps(
        daily_df, Series(tuple(keys), short=True), step_hours=24
    ).select(
        *keys,
        col("ts").cast("date").alias("day"),
        coalesce("hours", lit(0)).alias("hours"),
        "mean",
    )


def edge_hours(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the first (``head``) and last (``tail``) ``count`` hours of each hourly series.

    ``position`` counts inward from each end. Missing hours appear as rows of nulls.
    """
    bounds_df = df.groupBy(*keys).agg(
        F.min("ts").alias("head"), F.max("ts").alias("tail")
    )
    positions = sequence(
        lit(1), least(lit(count), count_hours_inclusive("head", "tail"))
    )
    offset_hours = col("position") - 1
    return (
        bounds_df.withColumn("position", explode(positions))
        .select(
            *keys,
            col("position").cast("int"),
            add_hours("head", offset_hours).alias("head"),
            add_hours("tail", -offset_hours).alias("tail"),
        )
        .unpivot([*keys, "position"], ["head", "tail"], "edge", "ts")
        .join(df, [*keys, "ts"], "left")
    )
