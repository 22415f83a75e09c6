"""DuckDB SQL equivalents of the queries on stored hourly series."""

from spotcast.market import MEASURES
from spotcast.plans.fragments_sql import (
    each,
    finite_or_null,
    interpolated,
    format_local_time,
    training_rows,
    utc,
)

HOURLY_SERIES = f"""
SELECT zone, {utc("ts")} AS ts, {each(finite_or_null("{0}") + " AS {0}", MEASURES)} FROM hourly_snapshots"""

TRAINING_FEATURES = training_rows(HOURLY_SERIES)

FILLED_SERIES = interpolated(HOURLY_SERIES, "zone", MEASURES)

FILLED_BY_GAP_LENGTH = interpolated(HOURLY_SERIES, "zone", MEASURES, max_gap=4)

_LAST_NON_NULL_VALUES = each(
    "last_value({0} IGNORE NULLS) OVER series AS {0}", MEASURES
)

FORWARD_FILLED = f"""
SELECT zone, ts, {_LAST_NON_NULL_VALUES} FROM ({HOURLY_SERIES})
WINDOW series AS (PARTITION BY zone ORDER BY ts)"""

BACKWARD_FILLED = f"""
SELECT zone, ts, {_LAST_NON_NULL_VALUES} FROM ({HOURLY_SERIES})
WINDOW series AS (PARTITION BY zone ORDER BY ts DESC)"""

SNAPSHOT_ROWS = f"""
SELECT zone, ts, {format_local_time("ts", " ")} AS ts_text, {each("{0}", MEASURES)}
FROM ({HOURLY_SERIES})"""


def _missing_counts(query: str) -> str:
    return f"""
    SELECT zone, column_name, count(*) AS total, count(*) - count(value) AS missing
    FROM ({query}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({each("{0}", MEASURES)}))
    GROUP BY ALL"""


MISSING_SUMMARY = f"""
SELECT zone, column_name, raw.total AS row_count, raw.missing AS missing_before,
    round_even(10000 * raw.missing / raw.total, 0) / 100 AS missing_percent,
    filled.missing AS missing_after,
    rank() OVER (PARTITION BY zone ORDER BY raw.missing DESC)::INT AS missing_rank
FROM ({_missing_counts(HOURLY_SERIES)}) raw
JOIN ({_missing_counts(FILLED_SERIES)}) filled USING (zone, column_name)"""

PRICE_LAGS = f"""
SELECT zone, ts, price,
    max(price) OVER (
        series RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING
    ) AS price_lag_24h,
    max(price) OVER (
        series RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 168 HOURS PRECEDING
    ) AS price_lag_168h,
    lag(price, 24) OVER series AS price_lag_24,
    lag(price, 168) OVER series AS price_lag_168,
    coalesce(
        lag(ts, 24) OVER series <> ts - to_hours(24)
            OR lag(ts, 168) OVER series <> ts - to_hours(168),
        false
    ) AS misaligned
FROM ({HOURLY_SERIES})
WINDOW series AS (PARTITION BY zone ORDER BY ts)"""
