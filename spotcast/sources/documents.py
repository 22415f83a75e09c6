"""Forecast documents: the JSON that the daily job publishes and the dashboard reads.

A document holds the arrays ``history`` and ``forecast``. Every entry has a ``timestamp`` in local
time with its offset, ``real_price`` and ``pred_price``; forecast entries add the market drivers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from spotcast.functions.clock import (
    local_date,
    format_local_timestamp,
    parse_offset_timestamp,
)
from spotcast.functions.json_text import with_record_arrays
from spotcast.functions.numbers import finite_or_null
from spotcast.market import MARKET_DRIVERS
from spotcast.session import configure
from spotcast.storage import (
    exists,
    read_text,
    replace_partitions,
    replace_text,
    write_table,
)

SEGMENTS = ("history", "forecast")
PRICE_FIELDS = ("real_price", "pred_price")
VALUE_FIELDS = (*PRICE_FIELDS, *MARKET_DRIVERS)
SEGMENT_FIELDS = {"history": PRICE_FIELDS, "forecast": VALUE_FIELDS}

_ASIDE = "documents_pending"
_PROGRESS = "_publishing"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and typed ``history`` and ``forecast`` arrays.

    The arrays are never null. Entries with an invalid timestamp are dropped but still count
    towards ``position``. Entries compare by timestamp, then history before forecast, then position.
    """
    record_schema = ", ".join(
        ["timestamp: string", *[f"{name}: double" for name in VALUE_FIELDS]]
    )
    parsed_df = with_record_arrays(documents, col("body"), SEGMENTS, record_schema)
    return parsed_df.withColumns(
        {segment: _parse_entries(segment) for segment in SEGMENTS}
    ).drop("body")


def _parse_entries(segment: str) -> Column:
    def parse_entry(record: Column, index: Column) -> Column:
        values = {
            name: (
                finite_or_null(record[name])
                if name in SEGMENT_FIELDS[segment]
                else lit(None)
            )
            for name in VALUE_FIELDS
        }
        return struct(
            parse_offset_timestamp(record["timestamp"]).alias("ts"),
            lit(SEGMENTS.index(segment)).alias("precedence"),
            (index + 1).alias("position"),
            lit(segment).alias("segment"),
            record["timestamp"].alias("timestamp_text"),
            *[value.cast("double").alias(name) for name, value in values.items()],
        )

    entries = transform(coalesce(segment, array()), parse_entry)
    return F.filter(entries, lambda entry: entry["ts"].isNotNull())


def document_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode ``parse_documents`` output to one row per entry, keeping the document columns."""
    return parsed_df.select("*", inline(concat(*SEGMENTS))).drop(
        *SEGMENTS, "precedence"
    )


def write_documents(scored_df: DataFrame, folder: str) -> None:
    """Publish one document per scored run under ``<folder>/documents``.

    Documents are written as JSON Lines, partitioned by ``run_date``, to avoid millions of small
    files when there are many zones. They are upserted by run, so documents of runs that are not
    in ``scored_df`` are preserved.

    If the table already exists, the affected partitions are staged first. If the overwrite is
    interrupted, the next call completes it before doing anything else.
    """
    spark = scored_df.sparkSession
    _finish_publishing(spark, folder)
    body = to_json(struct("run_id", "zone", *SEGMENTS), {"ignoreNullFields": "false"})
    documents = (
        scored_df.groupBy("run_id", "zone", local_date("as_of").alias("run_date"))
        .agg(*[_ordered_entries(segment).alias(segment) for segment in SEGMENTS])
        .select("run_date", body.alias("body"))
    )
    if not exists(spark, f"{folder}/documents"):
        replace_partitions(documents, f"{folder}/documents", "run_date", kind="text")
        return
    runs = scored_df.select("run_id", local_date("as_of").alias("run_date")).distinct()
    run_dates = [
        run_date for [run_date] in runs.select("run_date").distinct().collect()
    ]
    existing_df = read_documents(spark, folder).filter(col("run_date").isin(run_dates))
    unchanged_df = existing_df.join(runs, "run_id", "left_anti").select(
        "run_date", "body"
    )
    write_table(documents.unionByName(unchanged_df), folder, _ASIDE)
    replace_text(spark, f"{folder}/{_PROGRESS}", _ASIDE)
    _finish_publishing(spark, folder)


def _finish_publishing(spark: SparkSession, folder: str) -> None:
    if read_text(spark, f"{folder}/{_PROGRESS}") == _ASIDE:
        staged_df = spark.read.parquet(f"{folder}/{_ASIDE}")
        replace_partitions(staged_df, f"{folder}/documents", "run_date", kind="text")
        replace_text(spark, f"{folder}/{_PROGRESS}", "finished")


def _ordered_entries(segment: str) -> Column:
    """Collect a run's entries for one segment (at most 241), sorted by ``ts`` rather than text."""
    entry = struct(
        format_local_timestamp("ts").alias("timestamp"), *SEGMENT_FIELDS[segment]
    )
    sortable_entry = when(col("segment") == segment, struct("ts", entry.alias("entry")))
    return sort_array(collect_list(sortable_entry))["entry"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read published documents as ``run_id``, ``zone``, ``run_date`` and ``body``."""
    lines = (
        configure(spark)
        .read.schema("body string, run_date date")
        .text(f"{folder}/documents")
    )
    run_metadata = from_json("body", "run_id bigint, zone string")
    return lines.select(inline(array(run_metadata)), "run_date", "body")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one JSON document per file, compact or indented, into the landed table's schema.

    Files must match ``<folder>/zone=<zone>/*.json``. ``as_of`` is the file modification time.
    """
    reader = configure(spark).read.schema("body string, zone string")
    files = reader.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("document_id"),
        "zone",
        col("_metadata.file_modification_time").alias("as_of"),
        "body",
    )
