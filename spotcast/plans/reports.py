"""Build dashboard tables and error reports from published forecast documents.

Each document is one row with a few hundred entries, so per-document transformations use array
functions and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    date_format,
    datediff,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_timestamp,
    to_utc_timestamp,
    when,
)

from spotcast.functions.clock import (
    to_local_time,
    local_date,
    format_local_timestamp,
    run_bound,
)
from spotcast.functions.numbers import to_cents_per_kwh, format_two_decimals
from spotcast.market import MARKET_DRIVERS, MARKET_TIME_ZONE
from spotcast.operators.combine import keep_last, asof_join
from spotcast.operators.distribution import density, histogram
from spotcast.operators.series import ZONES
from spotcast.sources.documents import (
    PRICE_FIELDS,
    SEGMENTS,
    VALUE_FIELDS,
    document_entries,
    parse_documents,
    read_document_files,
    read_documents,
)
from spotcast.sources.tables import read_table
from spotcast.storage import resolve_output_dir, materialize, write_table, write_tables

VIEWING_TIMES = ("09:00", "18:00")
# A document forecasts its publication day and the next two, and is viewed over the same period.
VIEWING_DAYS = 3

_DOCUMENT_COLUMNS = ("document_id", "zone", "as_of")


def read_forecast_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the documents to one row per entry, in EUR/MWh, and write ``faulty_documents``."""
    documents = materialize(_read_parsed_documents(spark, data_dir))
    output_path = resolve_output_dir(spark, "read_forecast_documents", output_dir)
    write_table(faulty_documents(documents), output_path, "faulty_documents")
    entries_df = document_entries(documents)
    return entries_df.select(
        "document_id", "zone", "segment", "position", "ts", *VALUE_FIELDS
    )


def forecast_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard tables for the ingested documents and return their timelines."""
    raw_df = read_table(spark, data_dir, "forecast_documents")
    return write_report(
        raw_df, resolve_output_dir(spark, "forecast_report", output_dir)
    )


def report_published_documents(
    spark: SparkSession, data_dir: str, published_dir: str, output_dir: str
) -> DataFrame:
    """Write the dashboard tables for the daily job's documents, using run IDs as document IDs."""
    raw_df = read_documents(spark, published_dir).select("run_id", "body")
    published_df = raw_df.join(read_table(spark, data_dir, "fetch_runs"), "run_id")
    return write_report(
        published_df.withColumnRenamed("run_id", "document_id"), output_dir
    )


def report_document_files(
    spark: SparkSession, document_dir: str, output_dir: str
) -> DataFrame:
    """Write the dashboard tables for documents stored as individual JSON files."""
    return write_report(read_document_files(spark, document_dir), output_dir)


def write_report(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Convert each document to a timeline in c/kWh and write the dashboard tables.

    Writes ``timeline``, ``price_outlook``, ``market_snapshot``, ``accuracy_view``,
    ``driver_view`` and ``faulty_documents``. Returns ``timeline``.
    """
    documents = materialize(parse_documents(raw_df))
    hourly_df = timelines(documents)
    timeline_df = hourly_df.select(
        "document_id", "zone", "ts", "segment", *VALUE_FIELDS
    )
    tables = write_tables(
        raw_df.sparkSession,
        output_path,
        timeline=lambda: timeline_df.sortWithinPartitions("document_id", "ts"),
        price_outlook=lambda: _build_price_outlook(hourly_df),
        market_snapshot=lambda: _build_market_snapshot(hourly_df),
        accuracy_view=lambda: past_entries(documents).drop("as_of"),
        driver_view=lambda: _market_drivers(documents),
        faulty_documents=lambda: faulty_documents(documents),
    )
    return tables["timeline"]


def dashboard_at_viewing_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    viewing_times: Sequence[str] = VIEWING_TIMES,
) -> DataFrame:
    """Replay each zone's dashboard at the local ``viewing_times`` on each day its documents cover."""
    raw_df = read_table(spark, data_dir, "forecast_documents")
    publication_date = local_date("as_of")
    viewing_date = explode(
        sequence(publication_date, date_add(publication_date, VIEWING_DAYS - 1))
    )
    local_ts = to_timestamp(concat_ws(" ", "day", "time"))
    views_df = (
        raw_df.select("zone", viewing_date.alias("day"))
        .withColumn("time", explode(lit(list(viewing_times))))
        .select("zone", to_utc_timestamp(local_ts, MARKET_TIME_ZONE).alias("ts"))
    )
    return write_views(
        raw_df,
        views_df,
        resolve_output_dir(spark, "dashboard_at_viewing_time", output_dir),
    )


def write_views(raw_df: DataFrame, views_df: DataFrame, output_path: str) -> DataFrame:
    """Build the dashboard from the latest document as of each ``zone`` and ``ts`` in ``views_df``.

    Writes point-in-time ``price_outlook`` and ``accuracy_view`` tables and returns their row counts
    with the viewing day's market snapshot. These values are null for an unreportable document.
    """
    publications_df = raw_df.selectExpr("zone", "as_of AS ts", "document_id")
    latest_df = asof_join(views_df, publications_df, ZONES).selectExpr(
        "document_id", "ts AS as_of"
    )
    documents = materialize(
        parse_documents(raw_df.drop("as_of")).join(latest_df, "document_id")
    )
    hourly_df = timelines(documents)
    rename_map = {"as_of": "viewed_at"}
    tables = write_tables(
        raw_df.sparkSession,
        output_path,
        price_outlook=lambda: _build_price_outlook(
            hourly_df, "as_of"
        ).withColumnsRenamed(rename_map),
        accuracy_view=lambda: past_entries(documents).withColumnsRenamed(rename_map),
    )
    join_keys = ["zone", "viewed_at", "document_id"]
    summary_df = (
        documents.select(*_DOCUMENT_COLUMNS, _is_reportable().alias("is_reportable"))
        .join(
            _build_market_snapshot(hourly_df, "as_of").drop("day"),
            list(_DOCUMENT_COLUMNS),
            "left",
        )
        .withColumnsRenamed(rename_map)
    )
    for name, df in zip(
        ("outlook_rows", "accuracy_rows"), tables.values(), strict=True
    ):
        summary_df = summary_df.join(
            df.groupBy(*join_keys).agg(count("*").alias(name)), join_keys, "left"
        )
    count_exprs = [
        when(col("is_reportable"), coalesce(name, lit(0))).alias(name)
        for name in ("outlook_rows", "accuracy_rows", "hours")
    ]
    price_cols = ("avg_price", "min_price", "min_time", "max_price", "max_time")
    return summary_df.select(*join_keys, "is_reportable", *count_exprs, *price_cols)


def price_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official and predicted prices from noon on the publication day onward, in c/kWh."""
    return _build_price_outlook(timelines(_read_parsed_documents(spark, data_dir)))


def accuracy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted and official prices for the past week, in c/kWh."""
    return past_entries(_read_parsed_documents(spark, data_dir)).drop("as_of")


def driver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast price, in c/kWh, with its four market drivers unpivoted to rows."""
    return _market_drivers(_read_parsed_documents(spark, data_dir))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication day's mean official price, and its min and max with local times."""
    return _build_market_snapshot(timelines(_read_parsed_documents(spark, data_dir)))


def raw_data_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each document's timeline for display, numbering rows from latest to earliest."""
    return timelines(_read_parsed_documents(spark, data_dir)).select(
        "document_id",
        "ts",
        col("recency").alias("position"),
        format_local_timestamp("ts", " ").alias("local_time"),
        format_two_decimals(col("real_price")).alias("real_text"),
        format_two_decimals(col("pred_price")).alias("pred_text"),
    )


def residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of each zone's published forecast residuals, in EUR/MWh."""
    return histogram(_residuals(spark, data_dir), ["zone"], "residual", bins)


def residual_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of each zone's published forecast residuals, in EUR/MWh."""
    return density(_residuals(spark, data_dir), ["zone"], "residual", points)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and bias of published forecasts by zone and lead time in days, in c/kWh.

    An hour's actual price comes from the latest document with an official price for that hour.
    """
    hourly_df = materialize(
        timelines(_read_parsed_documents(spark, data_dir)).drop(
            "recency", *MARKET_DRIVERS
        )
    )
    official_df = hourly_df.dropna(subset=["real_price"]).select(
        *_DOCUMENT_COLUMNS, "ts", "real_price"
    )
    actuals_df = keep_last(official_df, ["zone", "ts"], ["as_of", "document_id"])
    error = col("actual") - col("pred_price")
    return (
        hourly_df.filter((col("segment") == "forecast") & col("pred_price").isNotNull())
        .join(
            actuals_df.selectExpr("zone", "ts", "real_price AS actual"),
            ["zone", "ts"],
            "left",
        )
        .groupBy(
            "zone", datediff(local_date("ts"), local_date("as_of")).alias("lead_days")
        )
        .agg(
            count("*").alias("forecasts"),
            count("actual").alias("scored"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
        )
    )


def timelines(documents: DataFrame) -> DataFrame:
    """Return one row per reportable parsed document and timestamp, with prices in c/kWh.

    The latest row has ``recency`` 1. Entries are deduplicated by timestamp without merging fields:
    forecast takes precedence over history, and within an array the last entry is kept.
    """
    sorted_entries = col("entries")

    def is_first_for_timestamp(entry: Column, index: Column) -> Column:
        return ~entry["ts"].eqNullSafe(get(sorted_entries, index - 1)["ts"])

    deduplicated_entries = when(
        _is_reportable(), F.filter(sorted_entries, is_first_for_timestamp)
    )
    return _convert_to_cents_per_kwh(
        documents.withColumn("entries", sort_array(concat(*SEGMENTS), asc=False))
        .select(
            *_DOCUMENT_COLUMNS, posexplode(deduplicated_entries).alias("index", "entry")
        )
        .select(
            *_DOCUMENT_COLUMNS,
            *[f"entry.{name}" for name in ("ts", "segment", *VALUE_FIELDS)],
            (col("index") + 1).alias("recency"),
        )
    )


def past_entries(documents: DataFrame) -> DataFrame:
    """Return the history entries before each reportable parsed document's ``as_of``, in c/kWh."""
    history_df = _segment_entries(documents, "history").filter(col("ts") < col("as_of"))
    return history_df.select(*_DOCUMENT_COLUMNS, "position", "ts", *PRICE_FIELDS)


def faulty_documents(documents: DataFrame) -> DataFrame:
    """Return the parsed documents that cannot be displayed, with the reason in ``fault``."""
    fault_reason = (
        when(~col("readable"), "unreadable")
        .when(size("history.ts") == 0, "no_history")
        .when(size("forecast.ts") == 0, "no_forecast")
    )
    return documents.select(*_DOCUMENT_COLUMNS, fault_reason.alias("fault")).dropna(
        subset=["fault"]
    )


def _read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, data_dir, "forecast_documents"))


def _is_reportable() -> Column:
    return (size("history") > 0) & (size("forecast") > 0)


def _convert_to_cents_per_kwh(df: DataFrame) -> DataFrame:
    return df.withColumns({name: to_cents_per_kwh(col(name)) for name in PRICE_FIELDS})


def _segment_entries(documents: DataFrame, segment: str) -> DataFrame:
    entries = inline(when(_is_reportable(), col(segment)))
    return _convert_to_cents_per_kwh(documents.select(*_DOCUMENT_COLUMNS, entries))


def _build_price_outlook(hours: DataFrame, *keys: str) -> DataFrame:
    outlook_df = hours.filter(col("ts") >= run_bound("outlook_start"))
    return outlook_df.select("document_id", "zone", *keys, "ts", *PRICE_FIELDS)


def _market_drivers(documents: DataFrame) -> DataFrame:
    id_cols = ["document_id", "zone", "position", "ts"]
    return (
        _segment_entries(documents, "forecast")
        .unpivot([*id_cols, "pred_price"], list(MARKET_DRIVERS), "driver", "value")
        .select(*id_cols, "driver", "value", "pred_price")
    )


def _build_market_snapshot(hours: DataFrame, *keys: str) -> DataFrame:
    price = col("real_price")

    def get_local_time_of_min(value: Column) -> Column:
        earliest_ts = F.min(struct(value.alias("value"), "ts"))["ts"]
        return date_format(to_local_time(earliest_ts), "HH:mm")

    return (
        hours.filter(price.isNotNull() & (local_date("ts") == local_date("as_of")))
        .groupBy("document_id", "zone", *keys, local_date("as_of").alias("day"))
        .agg(
            count("*").alias("hours"),
            avg(price).alias("avg_price"),
            F.min(price).alias("min_price"),
            get_local_time_of_min(price).alias("min_time"),
            F.max(price).alias("max_price"),
            get_local_time_of_min(-price).alias("max_time"),
        )
    )


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    entries_df = document_entries(_read_parsed_documents(spark, data_dir))
    return materialize(
        entries_df.selectExpr("zone", "real_price - pred_price AS residual")
    )
