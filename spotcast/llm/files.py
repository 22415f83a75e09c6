"""Direct file I/O from Spark tasks on a file system shared by all executors.

Tasks give each file a unique name and record it in a manifest table that Spark commits. Failed or
duplicate task attempts can therefore only leave orphan files that no manifest lists, and no
renames are needed.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from spotcast.sources.headers import resolve_uri
from spotcast.storage import hadoop_path

MANIFEST = "manifest"


def resolve_folder_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return a folder's fully qualified URI, which resolves identically on every node."""
    file_system, path = hadoop_path(spark, folder)
    if create:
        file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")


def new_file_name(file_index: int, extension: str) -> str:
    """Generate a unique shard file name. Names sort by partition id, then by ``file_index``."""
    partition_id = TaskContext.get().partitionId()
    return (
        f"shard-{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex[:16]}.{extension}"
    )


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for uncompressed binary writes."""
    file_system, path = resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)
