"""Quartile-based summary statistics and box plot statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    size,
    sort_array,
    transform,
    when,
)

from spotcast.functions.numbers import TOLERANCE
from spotcast.operators.combine import join_summary, add_series_aggregates
from spotcast.operators.series import Series
from spotcast.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Maximum distinct values per group and column that an exact percentile may buffer in one task.
MAX_EXACT_VALUES = 100_000
# The relative rank error of a quantile sketch is 1 / accuracy, or 0.1% here.
SKETCH_ACCURACY = 1000


def describe(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per series and column.

    The columns must not contain nulls.
    """
    series = series.measured(df)
    df, compressed_cols = _compress_for_quartiles(df, series, columns)
    if series.short:
        quartiles = _quartiles_by_sorting(compressed_cols.values())
    else:
        quartiles = array(*map(_exact_quartiles, compressed_cols.values()))
    moments = array(*map(_moments, columns))
    return (
        df.groupBy(*series.keys)
        .agg(moments.alias("moments"), quartiles.alias("quartiles"))
        .withColumn("column_name", lit(list(columns)))
        .select(*series.keys, inline(arrays_zip("column_name", "moments", "quartiles")))
        .select(*series.keys, "column_name", *_summary_columns())
    )


def describe_approx(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``describe`` statistics for one column in one pass, with approximate quartiles."""
    quartiles = percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)
    return (
        df.groupBy(*keys)
        .agg(_moments(column).alias("moments"), quartiles.alias("quartiles"))
        .select(*keys, *_summary_columns())
        .filter(col("n") > 0)
    )


def box_statistics(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per series, ignoring nulls.

    Whiskers end at the furthest values within 1.5 interquartile ranges of the box.
    """
    series = series.measured(df)
    df, compressed_cols = _compress_for_quartiles(
        df.dropna(subset=[column]), series, [column]
    )
    value = col(column)
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + TOLERANCE
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        add_series_aggregates(
            df, series, quartiles=_exact_quartiles(compressed_cols[column])
        )
        .select(*series.keys, value, *_named_quartiles())
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n"),
            *[first(name).alias(name) for name in QUARTILES],
            F.min(least(when(is_inlier, value), q1)).alias("whisker_low"),
            F.max(greatest(when(is_inlier, value), q3)).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def _exact_quartiles(value: Column) -> Column:
    return percentile(value, list(QUARTILES.values()))


def _quartiles_by_sorting(values: Iterable[Column]) -> Column:
    """Return an array of each column's ``_exact_quartiles`` in half the time. Short series only."""

    def compute_quartiles(sorted_values: Column) -> Column:
        def interpolate_quantile(fraction: Column) -> Column:
            position = fraction * (size(sorted_values) - 1)
            lower, upper = (
                sorted_values[round_fn(position).cast("int")]
                for round_fn in (floor, ceil)
            )
            return lower + (upper - lower) * (position % 1)

        return transform(lit(list(QUARTILES.values())), interpolate_quantile)

    sorted_arrays = [sort_array(collect_list(value.cast("double"))) for value in values]
    return transform(array(*sorted_arrays), compute_quartiles)


def _named_quartiles() -> list[Column]:
    return [col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)]


def _moments(column: str) -> Column:
    value = f"double(`{column}`)"
    # Merging partial stddev aggregates introduces rounding error on a constant column.
    return expr(f"""struct(
        count({value}) AS n,
        avg({value}) AS mean,
        CASE WHEN min({value}) < max({value}) THEN stddev_samp({value})
             WHEN count({value}) > 1 THEN 0 END AS std,
        min({value}) AS minimum,
        max({value}) AS maximum
    )""")


def _summary_columns() -> list[Column | str]:
    """Flatten ``moments`` and ``quartiles``, placing the quartiles between the min and max."""
    moments = [f"moments.{name}" for name in ("n", "mean", "std", "minimum")]
    return [*moments, *_named_quartiles(), "moments.maximum"]


def _compress_for_quartiles(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame and, per column, a low-cardinality expression with the same quartiles.

    Most series are left unchanged. For very long ones, a quantile sketch bounds each quartile and
    values outside those intervals are clamped to a bound. This preserves the sort order and the
    values near each quartile, so the quartiles remain exact.
    """
    max_series_size = 0
    if not series.short:
        df = materialize(df)
        max_series_size = (
            df.groupBy(*series.keys).count().agg(F.max("count")).first()[0] or 0
        )
    if max_series_size <= MAX_EXACT_VALUES:
        return df, {name: col(name) for name in columns}

    # The margin on each side is three times the rank error, so each of the three intervals safely
    # contains its quartile and covers at most 8 / accuracy of the series.
    accuracy = 24 * max_series_size // MAX_EXACT_VALUES
    margin = 3 / accuracy
    bound_quantiles = [
        fraction + offset
        for fraction in QUARTILES.values()
        for offset in (-margin, margin)
    ]
    sketches = [
        percentile_approx(c, bound_quantiles, accuracy).alias(f"_edges_{c}")
        for c in columns
    ]
    bounds_df = (
        df.groupBy(*series.keys)
        .agg(count("*").alias("_rows"), *sketches)
        .filter(col("_rows") > max(MAX_EXACT_VALUES, 2 * accuracy))
    )

    def clamp_to_bounds(value: Column, bounds: Column) -> Column:
        return (
            when(bounds.isNull(), value)
            .when(value <= bounds[1], greatest(value, bounds[0]))
            .when(value <= bounds[3], greatest(value, bounds[2]))
            .when(value <= bounds[5], greatest(value, bounds[4]))
            .otherwise(bounds[5])
        )

    compressed_cols = {
        name: clamp_to_bounds(col(name), col(f"_edges_{name}")) for name in columns
    }
    return join_summary(df, bounds_df, series.keys, how="left"), compressed_cols
