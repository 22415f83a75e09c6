"""Per-group histograms and kernel density estimates.

Both scan the input twice: once to find each group's range and once to count values within it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from spotcast.functions.numbers import TOLERANCE
from spotcast.operators.combine import join_summary

MIN_DENSITY = 1e-12
# At this many bandwidths from its centre, a Gaussian kernel has decayed to 1e-32 of its peak.
_KERNEL_RADIUS = 12


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, bins: int = 100
) -> DataFrame:
    """Count each group's values in equal-width bins from min to max, including empty bins.

    The last bin includes its upper edge. A group with one distinct value gets a range of width 1.
    """
    value_counts_df = _value_counts(df, keys, column)
    min_value = F.min(column)
    max_value = F.max(column)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg((min_value - padding).alias("low"), (max_value + padding).alias("high"))
    )
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    bin_index = floor((col("value") - low + TOLERANCE) / (high - low) * bins)
    bin_counts_df = (
        join_summary(value_counts_df, ranges_df, keys, spread_by=["value"])
        .groupBy(*keys, (least(bin_index, lit(bins - 1)) + 1).cast("int").alias("bin"))
        .agg(F.sum("copies").alias("row_count"))
    )
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(bin_counts_df, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
            when(bin_number < bins, low + bin_number * (high - low) / bins)
            .otherwise(high)
            .alias("bin_high"),
            coalesce("row_count", lit(0)).alias("row_count"),
        )
    )


def density(
    df: DataFrame, keys: Sequence[str], column: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid over each group's range.

    The bandwidth follows Scott's rule. Each distinct value contributes only to grid points within
    the kernel radius, which shrinks as the group grows. Constant groups return no rows.
    """
    count = F.count(column)
    grids_df = (
        df.groupBy(*keys)
        .agg(
            count.alias("n"),
            F.min(column).alias("low"),
            ((F.max(column) - F.min(column)) / (num_points - 1)).alias("step"),
            (stddev_samp(column) * F.pow(count, -1 / 5)).alias("bandwidth"),
        )
        .filter(col("step") > 0)
    )
    value, low, step, bandwidth = (
        col(name) for name in ("value", "low", "step", "bandwidth")
    )
    centre = (value - low) / step + 1
    radius = _KERNEL_RADIUS * bandwidth / step
    kernel_points = sequence(
        greatest(floor(centre - radius), lit(1)).cast("int"),
        least(ceil(centre + radius), lit(num_points)).cast("int"),
    )
    x = low + (col("point") - 1) * step
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        join_summary(
            _value_counts(df, keys, column), grids_df, keys, spread_by=["value"]
        )
        .withColumn("point", explode(kernel_points))
        .groupBy(*keys, "point")
        .agg(F.sum(col("copies") * exp(-0.5 * distance * distance)).alias("mass"))
    )
    estimate = col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        grids_df.withColumn("point", explode(sequence(lit(1), lit(num_points))))
        .join(kernel_sums_df, [*keys, "point"], "left")
        .select(
            *keys,
            "point",
            x.alias("x"),
            when(estimate >= MIN_DENSITY, estimate).otherwise(0.0).alias("density"),
            "bandwidth",
        )
    )


def _value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
