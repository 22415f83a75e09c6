"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 10
# Bytes of the largest input table per initial shuffle partition, and the partition count limit.
INPUT_BYTES_PER_PARTITION = 2 << 20
_MAX_PARTITIONS = 20_000
# Target rows per scan task, based on the table with the most rows.
SCANNED_ROWS_PER_TASK = 400_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
# The feeds compress about 20x, so Spark's 128 and 64 MB defaults would mean gigabytes per task.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Partitioned writes skip the sort for up to this many output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
_OPEN_COST = "spark.sql.files.openCostInBytes"
_SMALL_OPEN_COST = "256k"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    app_name: str = "spotcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site per column expression doubles the time to build plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single job has more stages than the default codegen cache can hold.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The feeds compress about 20x, so even small files are worth splitting, and only
            # runtime statistics show what is safe to broadcast.
            _OPEN_COST: _SMALL_OPEN_COST,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Called by every reader.

    Sets the time zone to UTC, as the clock functions require. Unless already configured, local
    sessions get one shuffle partition per core and all sessions get small partition sizes. Other
    settings are unchanged.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    for key, value in _PARTITION_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_file_open_cost(spark: SparkSession) -> None:
    """Lower the file open cost, if unset, so that one task can read dozens of small files.

    Spark's 4 MB default would limit each task to four files.
    """
    if spark.conf.get(_OPEN_COST, None) is None:
        spark.conf.set(_OPEN_COST, _SMALL_OPEN_COST)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery parallelism, if unset, so that each task lists many directories.

    By default Spark launches one task per directory, up to 10,000, which takes longer than the
    listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM, None) is None:
        spark.conf.set(_LISTING_PARALLELISM, 2 * spark.sparkContext.defaultParallelism)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, never lowering it.

    Adaptive query execution (AQE) coalesces small partitions but never splits those of an
    aggregation or sort, so with a fixed count the task size would grow with the input.
    """
    target_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if target_partitions > _shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, target_partitions)


def tune_scan_partitions(spark: SparkSession, row_count: int) -> None:
    """Scale the minimum scan partition count to the row count, never lowering it.

    A compressed row can take less than a byte, so a fixed-size split can hold millions of rows,
    and the task aggregating them holds nearly one group per row.
    """
    target_partitions = min(row_count // SCANNED_ROWS_PER_TASK, _MAX_PARTITIONS)
    current_partitions = (
        spark.conf.get(_SCAN_PARTITIONS, None) or spark.sparkContext.defaultParallelism
    )
    if target_partitions > int(current_partitions):
        spark.conf.set(_SCAN_PARTITIONS, target_partitions)
        # The file open cost is a lower bound on the split size.
        configure_file_open_cost(spark)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a step that multiplies the row count.

    The partition count is explicit because AQE would coalesce partitions that are still small.
    """
    return df.repartition(_shuffle_partitions(df.sparkSession), *keys)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling it cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_SHUFFLE_PARTITIONS)
    )
