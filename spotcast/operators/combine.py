"""Operators for unions, time series alignment, joins and deduplication."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
)

from spotcast.operators.fill import forward_fill
from spotcast.operators.series import Series
from spotcast.storage import materialize

MAX_BROADCAST_ROWS = 100_000
NUM_SALT_BUCKETS = 32


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_time_series(
    dfs: Iterable[DataFrame], series: Series, tasks: int | None = None
) -> DataFrame:
    """Align DataFrames with different columns on the union of their timestamps.

    Equivalent to a full outer join on the series keys and ``ts``, but needs only one shuffle for
    any number of inputs. Short series are partitioned by key, ready for window functions. If
    ``tasks`` is set, rows are spread evenly over that many partitions regardless of series length.
    """
    union_df = union_tables(dfs)
    if tasks:
        union_df = union_df.repartition(tasks, *series.keys, "ts")
    elif series.short:
        union_df = (
            series.dealt(union_df)
            if series.tasks
            else union_df.repartition(*series.keys)
        )
    value_cols = [name for name in union_df.columns if name not in (*series.keys, "ts")]
    return union_df.groupBy(*series.keys, "ts").agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def asof_join(
    timestamps_df: DataFrame, values_df: DataFrame, series: Series
) -> DataFrame:
    """Return the latest values at or before each distinct timestamp in ``timestamps_df``."""
    value_cols = [
        name for name in values_df.columns if name not in (*series.keys, "ts")
    ]
    markers_df = timestamps_df.select(*series.keys, "ts", lit(True).alias("_wanted"))
    filled_df = forward_fill(
        align_time_series([values_df, markers_df], series), series, value_cols
    )
    return filled_df.filter("_wanted").drop("_wanted")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, plus aggregates over all rows with that key."""
    return _deduplicate(df, keys, min_by, order_by, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Keep the last row per key by ``order_by``, plus aggregates over all rows with that key."""
    return _deduplicate(df, keys, max_by, order_by, aggregates)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so duplicates are reduced before the shuffle."""
    row_struct = struct(*[name for name in df.columns if name not in keys])
    deduped_df = df.groupBy(*keys).agg(
        select_row(row_struct, struct(*order_by)).alias("_row"), *aggregates
    )
    return deduped_df.select(
        *["_row.*" if name == "_row" else name for name in deduped_df.columns]
    )


def add_series_aggregates(
    df: DataFrame, series: Series, **aggregates: Column
) -> DataFrame:
    """Compute the given aggregates per series and add them to every row."""
    series = series.measured(df)
    if series.short:
        df = series.dealt(df)
        window = Window.partitionBy(*series.keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    summary_df = df.groupBy(*series.keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return join_summary(df, summary_df, series.keys)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = ("ts",),
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a summary that has one row per group.

    The summary is counted and, if small enough, broadcast to avoid shuffling ``df``. Otherwise
    the join key is salted by ``spread_by`` to distribute hot keys across tasks, and adaptive
    query execution handles any remaining skew.
    """
    summary_df = materialize(summary_df)
    if summary_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(summary_df), list(keys), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = summary_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")
