"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotcast.storage import hadoop_path, resolve_output_dir

# Keep slices small: intermediate arrays use about 20x the memory of the input text.
SLICE_BYTES = 2 << 20

_LIBRARY_ARCHIVE_NAME = "spotcast-tasks.zip"
_DISTRIBUTION_LOCK = threading.Lock()

type Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``func`` takes one Arrow array per input and returns one value per row for each output column.
    The first input determines the slice boundaries. Non-input columns never leave the JVM.
    """
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    input_struct = struct(
        *[_to_column(value).alias(f"input{i}") for i, value in enumerate(inputs)]
    )
    temp_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    result_df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_struct))
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Map each slice to any number of rows, passing ``func`` one Arrow array per column."""
    return map_partition_slices(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )


def map_partition_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices, sized by the first column."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches)):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the first column holds at most ``SLICE_BYTES`` plus one value.

    If the first column has an integer type, its values are treated as row sizes in bytes.
    """
    for batch in filter(len, batches):
        sizes = _byte_lengths(batch.column(0))
        split_points = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow, NumPy or Python columns to a record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(
            arrow_schema, map(columns.__getitem__, arrow_schema.names), strict=True
        )
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that tasks can import it."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if any(path.endswith(_LIBRARY_ARCHIVE_NAME) for path in sc.listFiles):
            return
        file_system, path = hadoop_path(
            spark, f"{resolve_output_dir(spark, 'library')}/{_LIBRARY_ARCHIVE_NAME}"
        )
        with closing(file_system.create(path, False)) as stream:
            stream.write(_build_library_archive())
        sc.addPyFile(file_system.makeQualified(path).toUri().toString())


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parent.parent
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_integer(values.type):
        return values.to_numpy()
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return lengths.astype(np.int64) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
