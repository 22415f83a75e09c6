"""Parse the API responses that daily runs received from the grid and weather services."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, inline_outer, lit, struct, when

from spotcast.functions.clock import truncate_to_hour, parse_offset_timestamp
from spotcast.functions.json_text import with_record_arrays
from spotcast.functions.numbers import finite_or_null
from spotcast.market import GRID_DATASETS, WEATHER_SIGNALS

MIN_ERROR_STATUS = 400


def aggregate_grid_records(
    responses: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the model datasets' records, each with a ``value``, by ``keys`` and hour ``ts``.

    A response that failed, is malformed or has no record with a valid timestamp yields one row
    with its details in ``skipped``, so bodies are parsed once for both the data and the report.
    These rows, and those for records with an invalid timestamp, have a null ``ts``.
    """
    is_success = coalesce(col("http_status") < MIN_ERROR_STATUS, lit(False))
    parsed_df = with_record_arrays(
        responses.filter(col("dataset_code").isin(*GRID_DATASETS)),
        when(is_success, col("body")),
        ["data"],
        "startTime: string, value: double",
    )
    has_records = exists(
        "data", lambda record: parse_offset_timestamp(record.startTime).isNotNull()
    )
    skip_reason = (
        when(~is_success, "failed")
        .when(~col("readable"), "unreadable")
        .when(~coalesce(has_records, lit(False)), "empty")
    )
    id_cols = ("response_id", "run_id", "dataset_code")
    skip_details = when(
        col("fault").isNotNull(), struct(*id_cols, "http_status", "fault")
    )
    hour = truncate_to_hour(parse_offset_timestamp(col("startTime")))
    return (
        parsed_df.withColumn("fault", skip_reason)
        .select(*id_cols, skip_details.alias("skipped"), "data")
        .select(*id_cols, "skipped", inline_outer("data"))
        .withColumns({"_hour": hour, "value": finite_or_null("value")})
        .groupBy(*keys, "_hour", "skipped")
        # A downstream filter on a grouping key would be pushed down and parse timestamps twice.
        .agg(F.max("_hour").alias("ts"), *aggregates)
        .drop("_hour")
    )


def skipped_responses(hourly_df: DataFrame) -> DataFrame:
    """Return the responses skipped by ``aggregate_grid_records``, with the reason in ``fault``."""
    return hourly_df.filter(col("skipped").isNotNull()).select("skipped.*")


def weather_signals() -> dict[str, Column]:
    """Extract the four model signals from a forecast step's ``stations`` map, null if missing."""
    return {
        signal: finite_or_null(col("stations")[station][parameter]["value"])
        for signal, (station, parameter) in WEATHER_SIGNALS.items()
    }
