"""Schemas and readers for the landed Parquet tables."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotcast.functions.numbers import nullify_non_finite
from spotcast.market import MEASURES
from spotcast.operators.features import training_features
from spotcast.session import configure, tune_scan_partitions, tune_shuffle_partitions
from spotcast.storage import materialize, stored_bytes, write_table

MAX_LISTED_RUNS = 1000
MAX_BROADCAST_RUNS = 5_000_000
# Below this size, counting rows from the Parquet footers is not worth an extra Spark job.
MIN_COUNTED_BYTES = 4 << 20

_RESPONSE_TABLES = ("grid_responses", "weather_forecasts", "price_quotes")


def double_fields(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "grid_readings": "zone string, feed string, start_time string, end_time string, reading string",
    "weather_observations": (
        "zone string, station string, obs_year int, obs_month int, obs_day int, time_utc string, "
        "wind_speed string, avg_temperature string"
    ),
    "price_lines": (
        "line_id bigint, file_name string, map_code string, datetime_utc string, "
        "resolution_code string, price double"
    ),
    "hourly_snapshots": f"zone string, ts timestamp, {double_fields(MEASURES)}",
    "fetch_runs": "run_id bigint, zone string, as_of timestamp",
    "grid_responses": (
        "response_id bigint, run_id bigint, dataset_code int, http_status int, body string"
    ),
    "weather_forecasts": (
        "seq bigint, run_id bigint, ts timestamp, "
        "stations map<string, map<string, struct<value: double>>>"
    ),
    "price_quotes": "run_id bigint, ts timestamp, price double",
    "forecast_documents": "document_id bigint, zone string, as_of timestamp, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema and tune partition counts."""
    path = f"{data_dir}/{name}.parquet"
    size_bytes = stored_bytes(spark, path)
    tune_shuffle_partitions(configure(spark), size_bytes)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if size_bytes >= MIN_COUNTED_BYTES:
        tune_scan_partitions(spark, df.count())
    return df


def read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly snapshots, replacing NaN and infinite measures with null."""
    return nullify_non_finite(read_table(spark, data_dir, "hourly_snapshots"))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training features from the hourly snapshots and materialize them for reuse."""
    return materialize(training_features(read_hourly_series(spark, data_dir)))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class RawHistory:
    """The unparsed rows of the three history sources, read from tables or raw files."""

    grid: DataFrame
    weather: DataFrame
    prices: DataFrame


def read_history(spark: SparkSession, data_dir: str) -> RawHistory:
    """Read the raw history from the landed tables."""
    table_names = ("grid_readings", "weather_observations", "price_lines")
    return RawHistory(*[read_table(spark, data_dir, name) for name in table_names])


@dataclass(frozen=True)
class LiveFeeds:
    """Daily runs and their API responses."""

    runs: DataFrame
    grid_responses: DataFrame
    weather_forecasts: DataFrame
    price_quotes: DataFrame

    @property
    def answers(self) -> tuple[DataFrame, ...]:
        """The grid, weather and price response tables."""
        return self.grid_responses, self.weather_forecasts, self.price_quotes

    def for_runs(self, runs: DataFrame) -> "LiveFeeds":
        """Filter the feeds to the given runs before any responses are parsed.

        Small sets of runs use an ``IN`` predicate, which allows file skipping. Larger sets are
        counted and use a broadcast semi join, to avoid shuffling responses that will be dropped.
        Above ``MAX_BROADCAST_RUNS``, responses are pre-filtered with a broadcast single-hash
        Bloom filter: the occupied buckets out of a fixed number of hash buckets.
        """
        run_ids = runs.select("run_id")
        id_literals = [str(run_id) for [run_id] in run_ids.take(MAX_LISTED_RUNS + 1)]
        if len(id_literals) <= MAX_LISTED_RUNS:
            predicate = f"run_id IN ({', '.join(id_literals) or 'NULL'})"
            filtered_dfs = [df.where(predicate) for df in self.answers]
        elif run_ids.count() <= MAX_BROADCAST_RUNS:
            filtered_dfs = [
                df.join(broadcast(run_ids), "run_id", "semi") for df in self.answers
            ]
        else:
            bucket = pmod(xxhash64("run_id"), lit(4 * MAX_BROADCAST_RUNS))
            buckets = broadcast(run_ids.select(bucket.alias("slot")).distinct())
            candidate_dfs = [
                df.join(buckets, bucket == col("slot"), "semi") for df in self.answers
            ]
            filtered_dfs = [df.join(run_ids, "run_id", "semi") for df in candidate_dfs]
        return LiveFeeds(runs.select("run_id", "zone", "as_of"), *filtered_dfs)

    def split(
        self, runs: DataFrame, parts: int, staging_dir: str
    ) -> Iterator["LiveFeeds"]:
        """Yield the feeds for each value of the zero-based ``part`` column of ``runs``.

        With multiple parts, responses are first written to ``staging_dir`` partitioned by
        ``part``, so the source is scanned once and each part reads only its own files.
        """
        if parts == 1:
            yield self.for_runs(runs)
            return
        run_parts = runs.select("run_id", "part")
        run_parts = (
            broadcast(run_parts)
            if run_parts.count() <= MAX_BROADCAST_RUNS
            else run_parts
        )
        joined_dfs = [
            df.join(run_parts, "run_id").select(*df.columns, "part")
            for df in self.answers
        ]
        staged_dfs = [
            write_table(df, staging_dir, name, partition_by="part")
            for name, df in zip(_RESPONSE_TABLES, joined_dfs, strict=True)
        ]
        for part in range(parts):
            yield LiveFeeds(
                *[df.where(f"part = {part}").drop("part") for df in (runs, *staged_dfs)]
            )


def read_live_feeds(spark: SparkSession, data_dir: str) -> LiveFeeds:
    """Read the runs and their responses from the landed tables."""
    table_names = ("fetch_runs", *_RESPONSE_TABLES)
    return LiveFeeds(*[read_table(spark, data_dir, name) for name in table_names])
