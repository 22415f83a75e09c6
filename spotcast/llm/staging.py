"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spotcast.storage import hadoop_path, resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingArea:
    """A temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._spark, self._job = spark, job_name
        self._folder = resolve_output_dir(spark, f"{job_name}-steps")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is needed only inside the ``with`` block."""
        return self._write(df, self._folder)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that stays readable after the ``with`` block exits."""
        return self._write(df, resolve_output_dir(self._spark, self._job))

    def _write(self, df: DataFrame, output_dir: str) -> DataFrame:
        path = f"{output_dir}/table{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            # Most columns are hashes and ids, which do not benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since later steps read the written table."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
