"""Ordered window operations on time series that avoid processing a long series in a single task.

Operators first measure the series sizes. If all are short, each is one window partition and only
one shuffle is needed. Otherwise series are split into weekly blocks, and oversized blocks are split
further based on their row counts. Blocks stay distributed across tasks, and only one summary row
per block is sorted per series. Both strategies return the same rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    desc,
    expr,
    floor,
    posexplode,
    row_number,
    unix_micros,
    when,
)

from spotcast.functions.clock import HOUR_MICROS, epoch_hour
from spotcast.storage import materialize

# Almost six years of hourly data.
MAX_SHORT_ROWS = 50_000
# Target number of rows each task sorts when repartitioning short series, regardless of input size.
ROWS_PER_TASK = 200_000
BLOCK_HOURS = 168
# An hourly chunk plus its overlap stays below the 4,096 rows that a window buffers in memory.
CHUNK_ROWS = 20 * BLOCK_HOURS
MAX_BROADCAST_CUTS = 1_000_000


@dataclass(frozen=True)
class Series:
    """Partitioning spec for time series whose rows are unique by non-null ``keys`` and ``ts``.

    ``short`` is whether every series fits in one task. If it is None, each operator measures its
    input; call ``measured`` once to reuse the result across operators. Each DataFrame in ``cuts``
    maps oversized blocks to the ``_length`` of their sub-blocks. ``tasks`` is the partition count
    for short series, set if their rows were counted and are too many for one task.
    """

    keys: tuple[str, ...]
    short: bool | None = None
    cuts: tuple[DataFrame, ...] = ()
    tasks: int | None = None

    def measured(self, rows: DataFrame, size: Column | None = None) -> "Series":
        """Return this spec with ``short`` resolved from row counts or the ``size`` aggregate."""
        if self.short is not None:
            return self
        size = F.count("*") if size is None else size
        sizes_df = rows.groupBy(*self.keys).agg(size.alias("size"))
        max_size, total_size = (
            value or 0 for value in sizes_df.agg(F.max("size"), F.sum("size")).first()
        )
        if max_size <= MAX_SHORT_ROWS:
            return replace(
                self, short=True, tasks=tasks_for(rows.sparkSession, total_size)
            )
        series = replace(self, short=False)
        while count := (
            oversized_df := materialize(series._crowded_blocks(rows))
        ).count():
            splits_df = (
                broadcast(oversized_df) if count <= MAX_BROADCAST_CUTS else oversized_df
            )
            series = replace(series, cuts=(*series.cuts, splits_df))
        return series

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition short series by key if ``tasks`` is set. Matching partitioning is reused.

        By default Spark sizes partitions by compressed bytes, a poor proxy for sort cost.
        """
        return rows.repartition(self.tasks, *self.keys) if self.tasks else rows

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add ``_block``, the start of each row's block in epoch microseconds."""
        # A nullable join key would add a null filter to only one side and prevent shuffle reuse.
        block_start_sql = (
            "coalesce(unix_micros(ts) - pmod(unix_micros(ts) - {0}, {1}), {0})"
        )
        rows = rows.withColumn(
            "_block", expr(block_start_sql.format(0, BLOCK_HOURS * HOUR_MICROS))
        )
        for splits_df in self.cuts:
            rows = (
                rows.join(splits_df, splits_df.drop("_length").columns, "left")
                .withColumn("_block", expr(block_start_sql.format("_block", "_length")))
                .select(rows.columns)
            )
        return rows

    def split_by(self, *columns: str) -> "Series":
        """Return a copy with ``columns`` appended to the series keys."""
        return replace(self, keys=(*self.keys, *columns))

    def _crowded_blocks(self, rows: DataFrame) -> DataFrame:
        """Find blocks larger than two chunks, with the duration of one chunk of evenly spaced rows."""
        span = expr("unix_micros(max(ts)) - unix_micros(min(ts))")
        return (
            self.blocked(rows)
            .groupBy(*self.keys, "_block")
            .agg(F.count("*").alias("_rows"), span.alias("_span"))
            .filter(f"_rows > {2 * CHUNK_ROWS} AND _span > 0")
            .selectExpr(
                *self.keys, "_block", f"ceil(_span / _rows * {CHUNK_ROWS}) AS _length"
            )
        )


ZONES = Series(("zone",))
ZONE_FEEDS = Series(("zone", "feed"))


def tasks_for(spark: SparkSession, rows: float) -> int | None:
    """Return the task count, rounded up to a multiple of the core count, or None if one suffices."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(rows / (cores * ROWS_PER_TASK))
        if rows > ROWS_PER_TASK
        else None
    )


def join_block_summary(
    blocked_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the summary of its ``_block``. Only the summaries are held in memory."""
    return blocked_df.join(summary_df.hint("shuffle_hash"), [*keys, "_block"])


def apply_row_window(
    rows: DataFrame,
    series: Series,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add columns that depend on up to ``lookback`` preceding rows, regardless of their age.

    ``build_columns`` takes a time-ordered window and returns the new columns. The blocks of a long
    series are grouped into evenly sized chunks, and each chunk also gets a copy of the blocks
    containing its preceding ``lookback`` rows.
    """
    series = series.measured(rows)
    if series.short:
        window = Window.partitionBy(*series.keys).orderBy("ts")
        return series.dealt(rows).withColumns(build_columns(window))

    def get_chunk_id(position: Column) -> Column:
        return floor(position / max(CHUNK_ROWS, lookback))

    start = col("_rows_before")
    end = col("_rows_before") + col("_rows")
    chunk_ids = array(
        get_chunk_id(start), get_chunk_id(end), get_chunk_id(end + lookback - 1)
    )
    blocked_df = series.blocked(rows)
    block_chunks_df = _block_offsets(blocked_df, series.keys).select(
        *series.keys,
        "_block",
        posexplode(array_distinct(chunk_ids)).alias("_copy", "_chunk"),
    )
    return (
        join_block_summary(blocked_df, block_chunks_df, series.keys)
        .withColumns(
            build_columns(Window.partitionBy(*series.keys, "_chunk").orderBy("ts"))
        )
        .filter(col("_copy") == 0)
        .drop("_block", "_copy", "_chunk")
    )


def apply_time_window(
    rows: DataFrame,
    series: Series,
    hours: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add columns that depend on rows within a lookback of ``hours``.

    ``build_columns`` takes a window ordered by epoch microseconds. A long series is partitioned
    into periods, and rows near the end of each period are replicated into the next.
    """
    window = Window.orderBy(unix_micros("ts"))
    series = series.measured(rows)
    if series.short:
        return series.dealt(rows).withColumns(
            build_columns(window.partitionBy(*series.keys))
        )
    period_hours = max(4 * BLOCK_HOURS, hours)
    periods = array(
        *[floor((epoch_hour("ts") + offset) / period_hours) for offset in (0, hours)]
    )
    return (
        rows.select("*", posexplode(array_distinct(periods)).alias("_copy", "_period"))
        .withColumns(build_columns(window.partitionBy(*series.keys, "_period")))
        .filter(col("_copy") == 0)
        .drop("_copy", "_period")
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``block`` and then ``order_by``.

    Each block is sorted independently. If ``limit`` is set, only rows up to that number are kept,
    and later blocks are pruned before sorting.
    """
    blocked_df = rows.withColumn("_block", block)
    offsets_df = _block_offsets(blocked_df, keys).drop("_rows")
    if limit is not None:
        offsets_df = offsets_df.filter(col("_rows_before") < limit)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    numbered_df = (
        join_block_summary(blocked_df, offsets_df, keys)
        .withColumn(output_col, col("_rows_before") + row_number().over(block_window))
        .drop("_block", "_rows_before")
    )
    return (
        numbered_df if limit is None else numbered_df.filter(col(output_col) <= limit)
    )


def latest_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series, with ``recency`` 1 for the most recent."""
    series = series.measured(rows)
    if series.short:
        recency_window = Window.partitionBy(*series.keys).orderBy(desc("ts"))
        numbered_df = rows.withColumn("recency", row_number().over(recency_window))
        return numbered_df.filter(col("recency") <= count)
    blocked_df = series.blocked(rows)
    descending_block = -col("_block")
    latest_df = add_row_numbers(
        blocked_df, series.keys, descending_block, [desc("ts")], "recency", count
    )
    return latest_df.withColumn("recency", col("recency").cast("int"))


def trailing_mean(column: str, size: int, window: WindowSpec) -> Column:
    """Return the rolling mean ending at the current row; null unless it covers ``size`` values."""
    frame = window.rowsBetween(1 - size, Window.currentRow)
    return when(F.count(column).over(frame) == size, avg(column).over(frame))


def _block_offsets(blocked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each block's row count and the total row count of earlier blocks in its group."""
    cumulative_window = Window.partitionBy(*keys).orderBy("_block")
    return (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_rows_before", F.sum("_rows").over(cumulative_window) - col("_rows")
        )
    )
