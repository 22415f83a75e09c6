"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotcast.sources.tables import SCHEMAS

HOUR = timedelta(hours=1)


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_instant(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def collect_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    if sort_cols:
        table = table.sort_by([(name, "ascending") for name in sort_cols])
    return [tuple(row.values()) for row in table.to_pylist()]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def write_input_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write Parquet input tables and return their directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def precompute_results[K](
    keys: Iterable[K], job: Callable[[K], DataFrame]
) -> dict[K, Future[pa.Table]]:
    """Run one job per key concurrently, since small jobs mostly wait, and block until all finish.

    A job's exception is raised only in the test that calls its ``result()``.
    """
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(lambda key: job(key).toArrow(), key) for key in keys}


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if os.path.exists(path := f"{input_dir}/{name}.parquet"):
                connection.read_parquet(path).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a result to pandas, with timezone-naive UTC timestamps at microsecond precision."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    pdf = table.to_pandas() if isinstance(table, pa.Table) else table.copy()
    for name in pdf.select_dtypes(["datetime", "datetimetz"]):
        pdf[name] = (
            pd.to_datetime(pdf[name], utc=True).dt.tz_localize(None).dt.as_unit("us")
        )
    return pdf


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns and rows, ignoring row order.

    If ``actual`` is a Spark DataFrame or Arrow table, its non-null floats must also be finite.
    """
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table):
        for name, column in zip(actual.column_names, actual.columns, strict=True):
            if pa.types.is_floating(column.type):
                assert np.isfinite(
                    column.drop_null().to_numpy()
                ).all(), f"{name} is not finite"
    left, right = as_pandas(actual), as_pandas(expected)
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"

    float_cols = list(left.select_dtypes("float").columns)
    sort_cols = [name for name in left.columns if name not in float_cols] + float_cols
    left, right = (
        pdf.sort_values(sort_cols).reset_index(drop=True) for pdf in (left, right)
    )
    for name in sort_cols:
        if name in float_cols:
            expected_values = right[name].astype(float)
            matches = np.isclose(
                left[name],
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = (left[name] == right[name]) | (
                left[name].isna() & right[name].isna()
            )
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows, first "
            f"{left[~matches].iloc[0].to_dict()} instead of {right[~matches].iloc[0].to_dict()}"
        )
