"""Exactly-once upserts from a file stream into a Parquet table.

Late and revised data can affect any past hour, so no watermark could finalize an hour and Spark's
state store would grow unbounded. The stored table holds the state instead: each batch is merged
with only the partitions it affects.

Each partition has two directories, and ``_manifest.json`` points to the active one. A batch writes
to the inactive one and then replaces the manifest, so it writes once and commits atomically.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, month, pmod, when, year
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spotcast.session import configure, tune_shuffle_partitions
from spotcast.sources.tables import SCHEMAS
from spotcast.storage import (
    materialize,
    read_text,
    replace_partitions,
    replace_text,
    stored_bytes,
    write_table,
)

FILES_PER_BATCH = 1000
# Default number of zone buckets per period. A table's bucket count is fixed at creation.
ZONE_BUCKETS = 8
ZONE_BUCKETS_SETTING = "spark.spotcast.zoneBuckets"


@dataclass(frozen=True)
class Landing:
    """A table's landing directory and the maximum number of files to read per batch."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read incoming Parquet files as a stream with the source table's schema."""
        tune_shuffle_partitions(configure(spark), stored_bytes(spark, self.folder))
        reader = self.reader(spark).schema(SCHEMAS[table])
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader for files of any age; by default Spark skips those over a week old."""
        reader = configure(spark).readStream
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


@dataclass(frozen=True)
class MergedTable:
    """A stored table and the merge function used to upsert rows into it.

    ``merge`` reduces the union of stored and new rows to the rows to keep. It must be independent
    of arrival order. Rows that it compares must have the same ``zone`` and integer ``period``,
    because the table is partitioned by period and zone bucket.

    If ``merge`` groups by all non-value columns, those columns can be passed as ``keys``. The
    merge and the output file layout then share a single shuffle.
    """

    name: str
    schema: str
    period: Callable[[], Column]
    merge: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest committed version of the table from ``folder``."""
        return self._read(
            spark, folder, self._manifest(spark, folder)["parts"].values()
        )

    def upsert(self, updates_df: DataFrame, folder: str, batch_id: int) -> None:
        """Upsert one batch. Replaying the latest batch after a failure at any point is idempotent."""
        spark = updates_df.sparkSession
        path = f"{folder}/{self.name}"
        manifest = self._manifest(spark, folder)
        if manifest["batch_id"] == batch_id:
            return
        active_dirs = manifest["parts"]
        partition_key = concat_ws(
            "-", self.period(), pmod(F.hash("zone"), lit(manifest["buckets"]))
        )
        incoming_df = materialize(
            updates_df.select(StructType.fromDDL(self.schema).names)
        )
        affected_parts = [
            part for [part] in incoming_df.select(partition_key).distinct().collect()
        ]

        stored_df = self._read(
            spark,
            folder,
            [active_dirs[part] for part in affected_parts if part in active_dirs],
        )
        parts_to_b = [
            part for part in affected_parts if active_dirs.get(part) == f"{part}a"
        ]
        target_dir = concat(
            partition_key, when(partition_key.isin(parts_to_b), "b").otherwise("a")
        )
        combined_df = stored_df.unionByName(incoming_df)
        if self.keys:
            sort_columns = ("part", *self.keys)
            merged_df = self.merge(
                combined_df.withColumn("part", target_dir).repartitionByRange(
                    *sort_columns
                )
            )
            # Sorting improves compression in both the output files and the next batch's shuffle.
            merged_df = merged_df.sortWithinPartitions(*sort_columns)
        else:
            merged_df = self.merge(combined_df).withColumn("part", target_dir)
        replace_partitions(merged_df, path, "part", "parquet", bool(self.keys))

        active_dirs |= {part: f"{part}a" for part in affected_parts} | {
            part: f"{part}b" for part in parts_to_b
        }
        replace_text(
            spark,
            f"{path}/_manifest.json",
            json.dumps(manifest | {"batch_id": batch_id}),
        )

    def _manifest(self, spark: SparkSession, folder: str) -> dict:
        if text := read_text(spark, f"{folder}/{self.name}/_manifest.json"):
            return json.loads(text)
        num_buckets = int(spark.conf.get(ZONE_BUCKETS_SETTING, str(ZONE_BUCKETS)))
        return {"batch_id": None, "buckets": num_buckets, "parts": {}}

    def _read(
        self, spark: SparkSession, folder: str, parts: Iterable[str]
    ) -> DataFrame:
        paths = [f"{folder}/{self.name}/part={part}" for part in parts]
        return spark.read.schema(self.schema).parquet(*paths)


def by_month(column: str = "ts") -> Column:
    """Return the calendar month as a period, e.g. 202510. Recent data affects only the latest periods."""
    return year(column) * 100 + month(column)


def process_available_batches(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all input since the last checkpoint in ``folder`` as micro-batches."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch_report(
    df: DataFrame, folder: str, report_name: str, batch_id: int
) -> None:
    """Write a batch's rows to a report table. A replayed batch overwrites its own partition."""
    write_table(df, f"{folder}/{report_name}", f"batch_id={batch_id}")
