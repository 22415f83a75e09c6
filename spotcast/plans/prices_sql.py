"""DuckDB SQL for the price queries."""

from spotcast.plans.fragments_sql import (
    RUNS,
    SPLIT,
    interpolated,
    format_local_time,
    utc,
)
from spotcast.plans.history_sql import PARSED_PRICES, PRICE_HOURLY

HOME_ZONE_PRICES = f"""
SELECT ts, {format_local_time("ts")} AS local_time, price, price / 10 AS price_c_kwh
FROM ({PRICE_HOURLY}) WHERE zone = 'FI'"""

FIRST_PRICE_LINES = f"""
SELECT zone, ts, line_id, file_name, price,
    count(*) OVER instant AS copies, count(DISTINCT price) OVER instant > 1 AS conflicting
FROM ({PARSED_PRICES}) WHERE ts IS NOT NULL
WINDOW instant AS (PARTITION BY zone, ts)
QUALIFY line_id = min(line_id) OVER instant"""

LATEST_LIVE_PRICES = f"""
SELECT zone, ts, price, quotes, run_id
FROM (
    SELECT run_id, date_trunc('hour', {utc("ts")}) AS ts, avg(price) AS price, count(*) AS quotes
    FROM price_quotes WHERE isfinite(price) GROUP BY ALL
) JOIN {RUNS} USING (run_id)
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY as_of DESC, run_id DESC) = 1"""

COMBINED_PRICES = f"""
SELECT zone, ts, coalesce(files.price, live.price) AS price,
    CASE WHEN files.price IS NOT NULL THEN 'files'
        WHEN live.price IS NOT NULL THEN 'live' ELSE 'none' END AS origin
FROM ({PRICE_HOURLY}) files FULL JOIN ({LATEST_LIVE_PRICES}) live USING (zone, ts)"""

PERSISTENCE_ERRORS = f"""
SELECT zone, {SPLIT} AS split, count(*) AS hours, avg(miss) AS mae
FROM (
    SELECT zone, ts, abs(price - lag(price, 24) OVER (PARTITION BY zone ORDER BY ts)) AS miss
    FROM ({interpolated(PRICE_HOURLY, "zone", ["price"], leading=False)})
)
WHERE miss IS NOT NULL GROUP BY ALL"""
