"""File and table I/O on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotcast.session import is_local, run_concurrently


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spotcast-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/spotcast/{job}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it on exit."""
    temp_dir = resolve_output_dir(spark, job)
    try:
        yield temp_dir
    finally:
        file_system, jvm_path = hadoop_path(spark, temp_dir)
        file_system.delete(jvm_path, True)


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: str = ""
) -> DataFrame:
    """Create or overwrite the Parquet table ``name`` in ``output_dir`` and read it back."""
    path = f"{output_dir}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, output_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, and return the written tables by name."""

    def build_and_write(name: str) -> tuple[str, DataFrame]:
        return name, write_table(builders[name](), output_dir, name)

    return dict(
        run_concurrently(spark, [partial(build_and_write, name) for name in builders])
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    kind: str = "parquet",
    pre_partitioned: bool = False,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Set ``pre_partitioned`` to skip the shuffle if ``rows`` is already partitioned by
    ``partition_col``.
    """
    # Rebalancing gives a small partition one file and spreads a large one over many tasks.
    partitioned_df = rows if pre_partitioned else rows.hint("rebalance", partition_col)
    writer = partitioned_df.write.mode("overwrite").partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").save(path, format=kind)


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once for reuse, as a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` for a path, using the session's credentials."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total bytes in files and directories matching a path or glob, or 0 if none."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    entries = file_system.globStatus(jvm_path) or []
    return sum(
        file_system.getContentSummary(entry.getPath()).getLength() for entry in entries
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return [entry.getPath().getName() for entry in entries]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a manifest or a progress marker."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.next", text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    gateway = spark.sparkContext._gateway
    file_system, target = hadoop_path(spark, path)
    target = file_system.makeQualified(target)
    options = gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(target.suffix(".next"), target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
