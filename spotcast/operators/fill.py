"""Gap filling. A gap is a run of consecutive null values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    rank,
    row_number,
    when,
)

from spotcast.functions.clock import epoch_hour
from spotcast.functions.numbers import percent
from spotcast.operators.series import Series, join_block_summary

# Placeholders for fill rules: the previous and next non-null values and their row numbers.
_NEIGHBOUR_FIELDS = ("before_value", "before_row", "after_value", "after_row")


def interpolate(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    max_gap: int | None = None,
    fill_leading: bool = True,
    by_time: bool = False,
) -> DataFrame:
    """Linearly interpolate interior gaps by row position and forward-fill trailing gaps.

    Gaps longer than ``max_gap`` rows are also forward-filled. Leading gaps are backward-filled if
    ``fill_leading`` is set and otherwise stay null. ``by_time`` interpolates an hourly series by
    elapsed hours, so missing rows count towards the gap.
    """
    span = "({after_row} - {before_row})"
    linear_rule = (
        "{before_value} + ({after_value} - {before_value}) * (_row - {before_row}) / "
        + span
    )
    if max_gap is not None:
        linear_rule = f"IF({span} <= {max_gap + 1}, {linear_rule}, NULL)"
    leading_rule = "{after_value}" if fill_leading else "NULL"
    return _fill_nulls(
        df, series, columns, [linear_rule, "{before_value}", leading_rule], by_time
    )


def forward_fill(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the previous non-null value, regardless of gap length."""
    return _fill_nulls(df, series, columns, ["{before_value}"])


def backward_fill(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the next non-null value, regardless of gap length."""
    return _fill_nulls(df, series, columns, ["{after_value}"])


def count_missing(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count nulls per series and column before and after ``interpolate``, ranked by most nulls.

    Only all-null columns still have nulls after interpolation, so there is no need to run it.
    """
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"), *[count(name).alias(name) for name in columns]
    )
    total = col("row_count")
    non_null_count = col("known")
    return counts_df.unpivot(
        [*keys, "row_count"], list(columns), "column_name", "known"
    ).select(
        *keys,
        "column_name",
        "row_count",
        (total - non_null_count).alias("missing_before"),
        percent(total - non_null_count, total).alias("missing_percent"),
        when(non_null_count == 0, total).otherwise(0).alias("missing_after"),
        rank()
        .over(Window.partitionBy(*keys).orderBy(non_null_count))
        .alias("missing_rank"),
    )


def _fill_nulls(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    rules: Sequence[str],
    by_time: bool = False,
) -> DataFrame:
    """Replace each null with the first non-null rule result. Spark prunes unused neighbour columns.

    For long series, neighbours are looked up within the row's block first, falling back to the
    surrounding blocks. Spark reuses one shuffle for both lookups.
    """
    series = series.measured(df)
    is_short = series.short
    partition_keys = series.keys if is_short else (*series.keys, "_block")
    frames = _window_frames(partition_keys, "ts", Window.currentRow)
    partitioned_df = series.dealt(df) if is_short else series.blocked(df)
    position = epoch_hour("ts") if by_time else row_number().over(frames["before"])
    numbered_df = partitioned_df.withColumn("_row", position)
    neighbour_exprs = {}
    for name in columns:
        for field, field_sql in (
            ("value", f"`{name}`"),
            ("row", _row_number_if_not_null(name)),
        ):
            last_non_null = expr(f"last({field_sql}, true)")
            neighbour_exprs |= {
                f"_{side}_{field}_{name}": last_non_null.over(frames[side])
                for side in frames
            }
    neighbours_df = numbered_df.withColumns(neighbour_exprs)
    if not is_short:
        block_neighbours_df = _block_neighbours(
            numbered_df, series.keys, columns, by_time
        )
        neighbours_df = join_block_summary(
            neighbours_df, block_neighbours_df, series.keys
        )

    def build_fill_expr(name: str) -> str:
        template = (
            "`_{0}_{1}`" if is_short else "coalesce(`_{0}_{1}`, `_block_{0}_{1}`)"
        )
        neighbours = {
            field: template.format(field, name) for field in _NEIGHBOUR_FIELDS
        }
        return (
            f"coalesce(`{name}`, {', '.join(rules).format(**neighbours)}) AS `{name}`"
        )

    return neighbours_df.selectExpr(
        [build_fill_expr(c) if c in columns else f"`{c}`" for c in df.columns]
    )


def _window_frames(
    keys: Sequence[str], order_by: str, frame_end: int
) -> dict[str, WindowSpec]:
    """Return frames over all preceding and all following rows, each ordered towards the current row.

    The lookahead uses a descending sort because an unbounded following frame takes quadratic time.
    """
    return {
        side: Window.partitionBy(*keys)
        .orderBy(ordering)
        .rowsBetween(Window.unboundedPreceding, frame_end)
        for side, ordering in (("before", asc(order_by)), ("after", desc(order_by)))
    }


def _row_number_if_not_null(column: str) -> str:
    return f"IF(`{column}` IS NULL, NULL, _row)"


def _block_neighbours(
    numbered_df: DataFrame, keys: Sequence[str], columns: Sequence[str], by_time: bool
) -> DataFrame:
    """Find the nearest non-null values before and after each block, in that block's row numbering."""
    frames = _window_frames(keys, "_block", -1)
    offset = lit(0) if by_time else col("_rows_before")
    boundary_aggs, neighbour_exprs = {}, {}
    # Later blocks use a block's last non-null value, and earlier blocks use its first.
    for side, agg_name in (("before", "max"), ("after", "min")):
        for name in columns:
            row_col = f"_block_{side}_row_{name}"
            value_col = f"_block_{side}_value_{name}"
            boundary_aggs[row_col] = expr(
                f"{agg_name}({_row_number_if_not_null(name)})"
            )
            boundary_aggs[value_col] = expr(
                f"{agg_name}_by(`{name}`, {_row_number_if_not_null(name)})"
            )
            neighbour_exprs[row_col] = (
                last(col(row_col) + offset, True).over(frames[side]) - offset
            )
            neighbour_exprs[value_col] = last(value_col, True).over(frames[side])
    return (
        numbered_df.groupBy(*keys, "_block")
        .agg(
            count("*").alias("_rows"),
            *[agg.alias(name) for name, agg in boundary_aggs.items()],
        )
        .withColumn(
            "_rows_before", coalesce(F.sum("_rows").over(frames["before"]), lit(0))
        )
        .withColumns(neighbour_exprs)
        .drop("_rows", "_rows_before")
    )
