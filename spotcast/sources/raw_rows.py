"""Parse raw history rows and quarantine invalid ones.

Every parser keeps all rows and returns ``source``, ``zone``, ``series`` (the feed, the station or
the literal "price"), ``ts``, the measures (``value``, or ``wind`` and ``temp``), ``fault`` and
``raw`` (the original row). A row is valid if ``fault`` is null, and has a ``ts`` if and only if it
is valid. An unparseable number becomes null and does not invalidate the row.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from spotcast.functions.clock import (
    parse_offset_timestamp,
    parse_utc_timestamp,
    timestamp_from_parts,
)
from spotcast.functions.numbers import finite_or_null, parse_number
from spotcast.operators.combine import union_tables
from spotcast.sources.tables import RawHistory
from spotcast.storage import materialize, write_table

log = logging.getLogger(__name__)

# Reasons to quarantine a row. Rows from stale files (``ignored_file``) are out of scope instead.
REJECTION_REASONS = ("no_zone", "bad_time")


def parse_grid(readings: DataFrame) -> DataFrame:
    """Parse grid readings. ``ts`` comes from ``start_time``, which needs ``Z`` or an offset."""
    return _build_parsed_rows(
        readings,
        source=lit("grid"),
        zone=col("zone"),
        series=col("feed"),
        ts=parse_offset_timestamp(col("start_time")),
        value=parse_number(col("reading")),
    )


def parse_weather(observations: DataFrame) -> DataFrame:
    """Parse station observations, building ``ts`` from the separate UTC date and time fields."""
    date_parts = [
        col(name).try_cast("int") for name in ("obs_year", "obs_month", "obs_day")
    ]
    return _build_parsed_rows(
        observations,
        source=lit("weather"),
        zone=col("zone"),
        series=col("station"),
        ts=timestamp_from_parts(*date_parts, col("time_utc")),
        wind=parse_number(col("wind_speed")),
        temp=parse_number(col("avg_temperature")),
    )


def parse_prices(lines: DataFrame) -> DataFrame:
    """Parse price lines. Valid lines must come from a ``.csv`` file and have a zone."""
    price_is_string = dict(lines.dtypes)["price"] == "string"
    return _build_parsed_rows(
        lines,
        when(~col("file_name").endswith(".csv"), "ignored_file").when(
            col("map_code").isNull(), "no_zone"
        ),
        source=lit("price"),
        zone=col("map_code"),
        series=lit("price"),
        ts=parse_utc_timestamp(col("datetime_utc")),
        value=(
            parse_number(col("price")) if price_is_string else finite_or_null("price")
        ),
    )


def parse_history(history: RawHistory) -> DataFrame:
    """Parse and union all three sources, keeping ``raw`` only where ``fault`` is set.

    The union copies every row, and the raw fields of all sources would dominate the row size.
    """
    parsed_dfs = (
        parse_grid(history.grid),
        parse_weather(history.weather),
        parse_prices(history.prices),
    )
    raw_if_invalid = when(col("fault").isNotNull(), col("raw"))
    return union_tables(df.withColumn("raw", raw_if_invalid) for df in parsed_dfs)


def _build_parsed_rows(
    df: DataFrame, exclusion_reason: Column | None = None, **columns: Column
) -> DataFrame:
    exclusion_reason = (
        lit(None).cast("string") if exclusion_reason is None else exclusion_reason
    )
    columns["ts"] = when(exclusion_reason.isNull(), columns["ts"])
    return df.select(
        *[column.alias(name) for name, column in columns.items()],
        exclusion_reason.alias("fault"),
        struct(*df.columns).alias("raw"),
    ).withColumn("fault", coalesce("fault", when(col("ts").isNull(), "bad_time")))


def rejected_row() -> Column:
    """Return a struct of source, rejection reason and raw fields for rejected rows, else null."""
    row = struct("source", col("fault").alias("verdict"), "raw")
    return when(col("fault").isin(*REJECTION_REASONS), row).alias("rejected")


def aggregate_with_quarantine(
    parsed_df: DataFrame,
    group_cols: Sequence[Column | str],
    aggregates: Sequence[Column],
    output_dir: str,
    persist_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Aggregate parsed rows and quarantine the rejected ones, in a single pass over the input.

    Each rejected row forms its own group. ``persist_fn`` stores and returns all groups, each with
    a ``row_count``. ``rejected`` is null for groups that are not quarantined.
    """
    rejected_row_id = when(
        col("fault").isin(*REJECTION_REASONS), monotonically_increasing_id()
    )
    grouped = parsed_df.withColumn("_serial", rejected_row_id).groupBy(
        *group_cols, rejected_row(), "_serial"
    )
    result = persist_fn(
        grouped.agg(count("*").alias("row_count"), *aggregates).drop("_serial")
    )
    write_quarantine(result, output_dir)
    return result


def write_quarantine(df: DataFrame, output_dir: str) -> None:
    """Overwrite the ``quarantine`` table with the ``rejected`` rows and log their count."""
    rejected_df = df.filter(col("rejected").isNotNull()).select(
        "rejected.source", "rejected.verdict", "rejected.raw.*"
    )
    rejected_count = write_table(rejected_df, output_dir, "quarantine").count()
    log.info("Set aside %d rows in %s/quarantine", rejected_count, output_dir)
