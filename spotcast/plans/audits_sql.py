"""DuckDB SQL equivalents of the data quality audits on raw historical data."""

from spotcast.plans.history_sql import (
    ALIGNED_HOURS,
    GRID_HOURLY,
    HISTORY_FEATURES,
    PARSED_GRID,
    PARSED_PRICES,
    PARSED_WEATHER,
    PRICE_HOURLY,
    WEATHER_HOURLY,
)

_RAW_ROWS = f"""
SELECT 'grid' AS source, zone, feed AS series, ts, value AS one, value AS other, false AS stale
FROM ({PARSED_GRID})
UNION ALL SELECT 'weather', zone, station, ts, wind, temp, false FROM ({PARSED_WEATHER})
UNION ALL SELECT 'price', zone, 'price', ts, price, price, NOT ends_with(file_name, '.csv')
FROM ({PARSED_PRICES})"""

VERDICT_COUNTS = f"""
SELECT source, coalesce(zone, '') AS zone,
    CASE WHEN stale THEN 'ignored_file' WHEN zone IS NULL THEN 'no_zone'
        WHEN ts IS NULL THEN 'bad_time' WHEN one IS NULL OR other IS NULL THEN 'missing_value'
        ELSE 'ok' END AS verdict,
    count(*) AS row_count
FROM ({_RAW_ROWS}) GROUP BY ALL"""

FEED_COVERAGE = f"""
SELECT source, zone, series, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    date_diff('hour', min(ts), max(ts)) + 1 AS span_hours,
    count(DISTINCT date_trunc('hour', ts)) FILTER (coalesce(one, other) IS NOT NULL)
        AS covered_hours
FROM ({_RAW_ROWS}) WHERE ts IS NOT NULL GROUP BY ALL"""

STAGE_ROW_COUNTS = f"""
WITH weather AS ({WEATHER_HOURLY}),
stages AS (
    SELECT zone, 'price' AS stage FROM ({PRICE_HOURLY})
    UNION ALL SELECT zone, 'station ' || station FROM weather
    UNION ALL SELECT zone, 'weather' FROM weather WHERE station IN ('helsinki', 'pori')
        GROUP BY zone, ts HAVING count(*) = 2
    UNION ALL SELECT zone, 'feed ' || feed FROM ({GRID_HOURLY})
    UNION ALL SELECT zone, 'aligned' FROM ({ALIGNED_HOURS})
    UNION ALL SELECT zone, 'features' FROM ({HISTORY_FEATURES})
)
SELECT zone,
    count(*) FILTER (stage = 'price') AS price_hours,
    count(*) FILTER (stage = 'station helsinki') AS helsinki_hours,
    count(*) FILTER (stage = 'station pori') AS pori_hours,
    count(*) FILTER (stage = 'weather') AS weather_hours,
    count(*) FILTER (stage = 'feed nuclear') AS nuclear_hours,
    count(*) FILTER (stage = 'feed solar') AS solar_hours,
    count(*) FILTER (stage = 'aligned') AS aligned_rows,
    count(*) FILTER (stage = 'features') AS feature_rows
FROM stages GROUP BY zone"""

FEED_EDGES = f"""
SELECT zone, feed, edge, position::INT AS position, ts, value
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY zone, feed ORDER BY ts) AS head,
        row_number() OVER (PARTITION BY zone, feed ORDER BY ts DESC) AS tail
    FROM ({GRID_HOURLY})
) UNPIVOT (position FOR edge IN (head, tail))
WHERE position <= 2"""
