"""Streaming jobs that incrementally update tables from daily runs and published documents.

Each job processes the files that have landed since its last call and returns the stored table.
Results are independent of arrival order, batch boundaries and restarts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from spotcast.functions.clock import local_date
from spotcast.models.store import load_model
from spotcast.operators.combine import keep_last, union_tables
from spotcast.plans.forecasts import score_runs
from spotcast.plans.live_frames import hourly_run_prices
from spotcast.plans.reports import faulty_documents, past_entries, timelines
from spotcast.sources.documents import PRICE_FIELDS, parse_documents
from spotcast.sources.tables import LiveFeeds
from spotcast.storage import materialize
from spotcast.streaming.upsert import (
    Landing,
    MergedTable,
    by_month,
    process_available_batches,
    write_batch_report,
)


def _newest_run_per_zone(rows: DataFrame) -> DataFrame:
    """Keep each zone's latest run, out of at most two: the stored run and the batch's latest."""
    run_key = struct("as_of", "run_id")
    is_latest = run_key == F.max(run_key).over(Window.partitionBy("zone"))
    return rows.withColumn("newest", is_latest).filter("newest").drop("newest")


CURRENT_FORECASTS = MergedTable(
    "current_forecasts",
    "zone string, segment string, ts timestamp, run_id bigint, real_price double, "
    "pred_price double, as_of timestamp",
    lambda: lit(0),
    _newest_run_per_zone,
)
TIMELINE = MergedTable(
    "timeline",
    "zone string, ts timestamp, document_id bigint, segment string, real_price double, "
    "pred_price double, as_of timestamp",
    by_month,
    lambda rows: keep_last(rows, ["zone", "ts"], ["as_of", "document_id"]),
)
DAILY_ACCURACY = MergedTable(
    "daily_accuracy",
    "zone string, day date, documents bigint, entries bigint, total_error double",
    lambda: by_month("day"),
    lambda rows: rows.groupBy("zone", "day").agg(
        *[F.sum(name).alias(name) for name in ("documents", "entries", "total_error")]
    ),
)


def stream_daily_forecast(
    spark: SparkSession,
    landing: Landing,
    feeds: LiveFeeds,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Update each zone's current forecast to exactly the hours of its latest run with prices.

    The runs' responses must already be in ``feeds``. The saved model is loaded once, and each
    batch builds features and predictions only for the runs that can become current.
    """
    model = load_model(spark, model_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = CURRENT_FORECASTS.read(spark, output_dir)
        newer_runs = materialize(
            _select_newer_runs(feeds.for_runs(batch_df), stored_df)
        )
        scored_df = (
            stored_df.limit(0)
            if newer_runs.isEmpty()
            else score_runs(feeds.for_runs(newer_runs), model)
        )
        CURRENT_FORECASTS.upsert(scored_df, output_dir, batch_id)

    process_available_batches(
        landing.stream(spark, "fetch_runs"), output_dir, process_batch
    )
    return CURRENT_FORECASTS.read(spark, output_dir).drop("as_of")


def stream_forecast_timeline(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Update each zone's persistent timeline, in c/kWh, using the latest document for each hour."""
    _merge_document_stream(spark, landing, output_dir, TIMELINE, timelines)
    return TIMELINE.read(spark, output_dir).drop("as_of")


def stream_accuracy_monitor(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Track the published model's past-week MAE, in c/kWh, per zone and publication date."""
    _merge_document_stream(spark, landing, output_dir, DAILY_ACCURACY, _document_errors)
    stored_df = DAILY_ACCURACY.read(spark, output_dir)
    return stored_df.selectExpr(
        "zone", "day", "documents", "entries", "total_error / entries AS mae"
    )


def _select_newer_runs(batch_feeds: LiveFeeds, stored_df: DataFrame) -> DataFrame:
    """Return each zone's latest incoming run with prices, unless the stored run is at least as recent."""
    hourly_prices = hourly_run_prices(batch_feeds.runs, batch_feeds.price_quotes)
    priced_runs = batch_feeds.runs.join(hourly_prices, "run_id", "left_semi")
    stored_runs = stored_df.select(
        *priced_runs.columns, lit(True).alias("is_stored")
    ).distinct()
    latest_runs = keep_last(
        union_tables([priced_runs, stored_runs]),
        ["zone"],
        ["as_of", "run_id", "is_stored"],
    )
    return latest_runs.filter(col("is_stored").isNull())


def _merge_document_stream(
    spark: SparkSession,
    landing: Landing,
    output_dir: str,
    table: MergedTable,
    updates_of: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert incoming documents into a table and report invalid ones in ``faulty_documents``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_documents(batch_df))
        table.upsert(updates_of(parsed), output_dir, batch_id)
        write_batch_report(
            faulty_documents(parsed), output_dir, "faulty_documents", batch_id
        )

    process_available_batches(
        landing.stream(spark, "forecast_documents"), output_dir, process_batch
    )


def _document_errors(parsed: DataFrame) -> DataFrame:
    return (
        past_entries(parsed)
        .dropna(subset=list(PRICE_FIELDS))
        .groupBy("document_id", "zone", local_date("as_of").alias("day"))
        .agg(
            lit(1).cast("long").alias("documents"),
            count("*").alias("entries"),
            F.sum(F.abs(col("real_price") - col("pred_price"))).alias("total_error"),
        )
    )
