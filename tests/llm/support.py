"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spotcast.llm.tables import SCHEMAS
from spotcast.sources.tables import create_local_dataframe


def generate_text(seed: int, num_words: int) -> str:
    """Generate a sentence of synthetic words. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo el an pä".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


LONG_TEXT = "\n".join(generate_text(-seed, 100) for seed in range(1000, 1400))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "Åland ÅLAND 🙂 x\x00y\r\nz",
    "same",
    "same",
    LONG_TEXT,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def sample_rows(input_dir: str, table_name: str) -> list[dict]:
    """Return the rows of a sample table, sorted by its first column."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_corpus_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
