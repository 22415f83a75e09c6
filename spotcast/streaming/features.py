"""Incrementally update the feature table without recomputing its history.

Each load that finds new hours appends a ``load_number=<n>`` partition to ``hours`` and
``features``; earlier partitions are never modified. It also saves each zone's last 168 hours as
``context``, the lookback that lag features need for later hours. A load is committed only once it
has a marker in ``_loads``, so an interrupted load is rerun on the next call.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from spotcast.functions.numbers import nullify_non_finite
from spotcast.operators.combine import join_summary, union_tables
from spotcast.operators.features import (
    FEATURE_TABLE_SCHEMA,
    PRICE_LAGS,
    training_features,
)
from spotcast.operators.series import ZONES, latest_rows
from spotcast.session import run_concurrently
from spotcast.sources.tables import SCHEMAS, read_hourly_series
from spotcast.storage import (
    list_names,
    materialize,
    read_if_exists,
    write_table,
    write_text,
)
from spotcast.streaming.upsert import Landing, process_available_batches

_HOURLY_SCHEMA = SCHEMAS["hourly_snapshots"]
_HOUR_KEY = ["zone", "ts"]


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Append features for the hourly snapshots added since the last call."""
    return refresh_features(read_hourly_series(spark, data_dir), output_dir)


def stream_feature_table(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Append features for the hourly snapshot files that landed since the last call."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_features(
            nullify_non_finite(batch_df).dropDuplicates(_HOUR_KEY), output_dir
        )

    process_available_batches(
        landing.stream(spark, "hourly_snapshots"), output_dir, process_batch
    )
    return _read_committed_rows(spark, output_dir, "features", FEATURE_TABLE_SCHEMA)


def refresh_features(hours: DataFrame, output_dir: str) -> DataFrame:
    """Append features for unprocessed hours, however late they arrive, and return the full table.

    Existing rows are never updated, even if a late-arriving hour falls within their lag window.
    Previously incomplete hours are added once late data completes them.
    """
    spark = hours.sparkSession
    load_number = _last_load_number(spark, output_dir) + 1
    processed_df = _read_committed_rows(
        spark, output_dir, "hours", _HOURLY_SCHEMA
    ).drop("load_number")
    existing_df = _read_committed_rows(
        spark, output_dir, "features", FEATURE_TABLE_SCHEMA
    )
    new_df = materialize(
        _exclude_stored_hours(hours, processed_df).select(processed_df.columns)
    )
    if new_df.isEmpty():
        return existing_df

    # Alternate between two context directories so that a load never overwrites its own input.
    context_df = read_if_exists(
        spark, f"{output_dir}/context/{(load_number - 1) % 2}", _HOURLY_SCHEMA
    )
    features = _exclude_stored_hours(
        _compute_incremental_features(new_df, context_df, processed_df),
        existing_df,
        since=new_df,
    )
    next_context_df = latest_rows(
        union_tables([context_df, new_df]), ZONES, max(PRICE_LAGS)
    ).drop("recency")
    writes = [
        lambda: write_table(
            new_df, f"{output_dir}/hours", f"load_number={load_number}"
        ),
        lambda: write_table(
            features, f"{output_dir}/features", f"load_number={load_number}"
        ),
        lambda: write_table(
            next_context_df, f"{output_dir}/context", str(load_number % 2)
        ),
    ]
    run_concurrently(spark, writes)
    write_text(spark, f"{output_dir}/_loads/{load_number}", "")
    return _read_committed_rows(spark, output_dir, "features", FEATURE_TABLE_SCHEMA)


def _compute_incremental_features(
    new_df: DataFrame, context_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Compute each zone's features from its first new hour onwards.

    ``processed_df`` is read only if there is late-arriving data.
    """
    zone_starts = materialize(
        new_df.groupBy("zone")
        .agg(F.min("ts").alias("first_new"))
        .join(
            context_df.groupBy("zone").agg(F.max("ts").alias("seen_until")),
            "zone",
            "left",
        )
        .selectExpr(
            "zone", "first_new", "coalesce(first_new < seen_until, false) AS late"
        )
    )

    def join_zone_starts(df: DataFrame) -> DataFrame:
        return join_summary(df, zone_starts, ZONES.keys)

    inputs = [join_zone_starts(new_df), join_zone_starts(context_df).filter("NOT late")]
    if not zone_starts.filter("late").isEmpty():
        history_df = materialize(join_zone_starts(processed_df).filter("late"))
        lookback_df = latest_rows(
            history_df.filter("ts < first_new"), ZONES, max(PRICE_LAGS)
        )
        inputs += [lookback_df.drop("recency"), history_df.filter("ts > first_new")]
    return (
        training_features(union_tables(inputs))
        .filter("ts >= first_new")
        .drop("first_new", "late")
    )


def _exclude_stored_hours(
    df: DataFrame, existing_df: DataFrame, since: DataFrame | None = None
) -> DataFrame:
    """Anti-join ``df`` against ``existing_df`` on zone and hour.

    Stored files before the earliest hour of ``since`` (default ``df``) are skipped.
    """
    [min_ts_micros] = (
        (df if since is None else since).agg(unix_micros(F.min("ts"))).first()
    )
    recent_df = existing_df.filter(
        col("ts") >= timestamp_micros(lit(min_ts_micros).cast("long"))
    )
    return df.join(recent_df, _HOUR_KEY, "anti")


def _last_load_number(spark: SparkSession, output_dir: str) -> int:
    return max(map(int, list_names(spark, f"{output_dir}/_loads")), default=0)


def _read_committed_rows(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> DataFrame:
    df = read_if_exists(spark, f"{output_dir}/{name}", f"{schema}, load_number int")
    return df.filter(col("load_number") <= _last_load_number(spark, output_dir))
