"""Read only the header lines of many files, in parallel on the executors.

This module is pickled by value, so executors need PyArrow installed but not this package.
"""

import csv
import io
import sys
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def header_fields(uri_col: str, delimiter: str) -> Column:
    """Return the fields of the first non-blank line of each file listed in ``uri_col``."""

    @arrow_udf("array<string>")
    def header(uris: pa.Array) -> pa.Array:
        fields = [_read_header_fields(uri, delimiter) for uri in uris.to_pylist()]
        return pa.array(fields, pa.list_(pa.string()))

    return header(uri_col)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    # Arrow uses the s3 scheme instead of Hadoop's s3a, and accepts only ASCII URIs.
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(unquote(rest), safe='/:@')}")


def _read_header_fields(uri: str, delimiter: str) -> list[str]:
    file_system, path = resolve_uri(uri)
    stream = file_system.open_input_stream(path)
    with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as lines:
        header_line = next((line for line in lines if line.strip()), "")
    return next(csv.reader([header_line], delimiter=delimiter))
