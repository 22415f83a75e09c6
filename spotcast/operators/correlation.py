"""Single-pass covariances and Pearson correlations.

Only ``pairwise_correlations`` supports columns with nulls.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    signum,
    when,
)

from spotcast.functions.numbers import to_double_array


def covariance_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n`` and the arrays ``means``, ``deviations`` and ``covariances`` for each group.

    The arrays hold population statistics in the order of ``columns``. The standard deviation of a
    constant column is exactly 0. Empty input returns no rows.

    Each column is aggregated as a separate group and paired with the next half of the columns,
    wrapping around. This covers all pairs and keeps the aggregate narrow enough for codegen.
    """
    num_cols = len(columns)
    max_offset = len(columns) // 2
    band = to_double_array(
        [
            f"covar_pop(_value, _circle[_index + {offset}])"
            for offset in range(max_offset + 1)
        ]
    )
    wrapped_df = df.withColumn(
        "_circle", to_double_array([*columns, *columns[:max_offset]])
    )
    bands_df = (
        _unpivot_columns(wrapped_df, columns)
        .groupBy(*keys, "_index")
        .agg(
            count("*").alias("n"),
            avg("_value").alias("mean"),
            population_stddev("_value").alias("deviation"),
            band.alias("band"),
        )
    )
    sorted_moments = expr(
        "sort_array(collect_list(struct(_index, mean, deviation, band)))"
    )
    matrix = expr(f"""
        transform(sequence(0, {num_cols - 1}), a -> transform(sequence(0, {num_cols - 1}), b ->
            IF(abs(a - b) <= {max_offset},
               moments[least(a, b)].band[abs(a - b)],
               moments[greatest(a, b)].band[{num_cols} - abs(a - b)])))
    """)
    return (
        bands_df.groupBy(*keys)
        .agg(F.max("n").alias("n"), sorted_moments.alias("moments"))
        .filter(col("n") > 0)
        .select(
            *keys,
            "n",
            col("moments.mean").alias("means"),
            col("moments.deviation").alias("deviations"),
            matrix.alias("covariances"),
        )
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``correlation`` of every (``column_a``, ``column_b``) pair for each group.

    The correlation is null if either column is constant.
    """
    column_names = lit(list(columns))
    stddevs = col("deviations")
    a, b = col("a"), col("b")
    correlation = _correlation(col("covariance"), stddevs[a], stddevs[b])
    return (
        covariance_matrix(df, keys, columns)
        .select(
            *keys, "n", "deviations", posexplode("covariances").alias("a", "matrix_row")
        )
        .select(
            *keys,
            "n",
            "deviations",
            "a",
            posexplode("matrix_row").alias("b", "covariance"),
        )
        .select(
            *keys,
            column_names[a].alias("column_a"),
            column_names[b].alias("column_b"),
            "n",
            when(a == b, signum(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )
    )


def pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``correlation_matrix``, but each pair uses the ``n`` rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    # Adding zero times the other column propagates its nulls.
    left, right = (
        to_double_array([f"{p[i]} + 0 * {p[1 - i]}" for p in pairs]) for i in (0, 1)
    )
    stddevs = population_stddev("_a"), population_stddev("_b")
    correlation = _correlation(covar_pop("_a", "_b"), *stddevs)
    pair_names = lit([list(pair) for pair in pairs])[col("_index")]
    a, b = col("_names")[0], col("_names")[1]
    return (
        df.select(*keys, posexplode(arrays_zip(left.alias("_a"), right.alias("_b"))))
        .select(*keys, col("pos").alias("_index"), "col.*")
        .groupBy(*keys, "_index")
        .agg(count("_a").alias("n"), correlation.alias("r"))
        .withColumn(
            "_names", explode(array_distinct(array(pair_names, reverse(pair_names))))
        )
        .select(
            *keys,
            a.alias("column_a"),
            b.alias("column_b"),
            "n",
            when(a == b, signum("r")).otherwise(col("r")).alias("correlation"),
        )
    )


def correlations_with(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], target: str
) -> DataFrame:
    """Return the ``correlation`` of each ``column_name`` with ``target`` for each group."""
    stddevs = population_stddev("_value"), population_stddev(target)
    correlation = _correlation(covar_pop("_value", target), *stddevs)
    return (
        _unpivot_columns(df, columns)
        .groupBy(*keys, "_index")
        .agg(correlation.alias("correlation"))
        .select(
            *keys, lit(list(columns))[col("_index")].alias("column_name"), "correlation"
        )
    )


def population_stddev(column: str) -> Column:
    """Return the population standard deviation, exactly 0 (no rounding error) for a constant."""
    return expr(f"IF(min({column}) < max({column}), stddev_pop({column}), 0)")


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        "*", posexplode(to_double_array(columns)).alias("_index", "_value")
    )


def _correlation(covariance: Column, stddev_a: Column, stddev_b: Column) -> Column:
    scale = stddev_a * stddev_b
    return when(scale > 0, greatest(least(covariance / scale, lit(1.0)), lit(-1.0)))
