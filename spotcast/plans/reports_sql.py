"""DuckDB SQL for the dashboard tables and error reports."""

from spotcast.market import MARKET_DRIVERS
from spotcast.plans.fragments_sql import (
    after_midnight,
    each,
    json_array,
    json_number,
    to_local_time,
    format_local_time,
    parse_offset_timestamp,
    utc,
)

_DRIVERS = each("{0}", MARKET_DRIVERS)

_ARRAY_ELEMENTS = f"""
    SELECT document_id, zone, {utc("as_of")} AS as_of, '{{0}}' AS segment,
        generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM (SELECT *, {json_array("body", "{0}")} AS items FROM forecast_documents)"""

_FORECAST_ONLY = (
    f"CASE WHEN segment = 'forecast' THEN {json_number('item', '{0}')} END AS {{0}}"
)

_ENTRIES = f"""
SELECT document_id, zone, as_of, segment, position,
    {parse_offset_timestamp("json_extract_string(item, '$.timestamp')")} AS ts,
    {json_number("item", "real_price")} AS real_price,
    {json_number("item", "pred_price")} AS pred_price,
    {each(_FORECAST_ONLY, MARKET_DRIVERS)}
FROM ({each(_ARRAY_ELEMENTS, ["history", "forecast"], " UNION ALL ")})
WHERE ts IS NOT NULL"""

_REPORTABLE_ENTRIES = f"""
SELECT * REPLACE (real_price / 10 AS real_price, pred_price / 10 AS pred_price) FROM ({_ENTRIES})
QUALIFY count(DISTINCT segment) OVER (PARTITION BY document_id) = 2"""

DATED_TIMELINES = f"""
FROM ({_REPORTABLE_ENTRIES})
QUALIFY row_number() OVER (
    PARTITION BY document_id, ts ORDER BY segment = 'forecast' DESC, position DESC
) = 1"""

DATED_PAST_ENTRIES = (
    f"FROM ({_REPORTABLE_ENTRIES}) WHERE segment = 'history' AND ts < as_of"
)

DOCUMENT_ENTRIES = f"SELECT * EXCLUDE (as_of) FROM ({_ENTRIES})"

TIMELINES = f"""
SELECT document_id, zone, ts, segment, real_price, pred_price, {_DRIVERS}
FROM ({DATED_TIMELINES})"""

PRICE_OUTLOOK = f"""
SELECT document_id, zone, ts, real_price, pred_price
FROM ({DATED_TIMELINES}) WHERE ts >= {after_midnight(12)}"""

PAST_ENTRIES = f"""
SELECT document_id, zone, position, ts, real_price, pred_price FROM ({DATED_PAST_ENTRIES})"""

MARKET_DRIVER_VALUES = f"""
SELECT document_id, zone, position, ts, driver, value, pred_price
FROM ({_REPORTABLE_ENTRIES}) UNPIVOT INCLUDE NULLS (value FOR driver IN ({_DRIVERS}))
WHERE segment = 'forecast'"""

MARKET_SNAPSHOT = f"""
SELECT document_id, zone, {to_local_time("as_of")}::DATE AS day, count(*) AS hours,
    avg(real_price) AS avg_price,
    min(real_price) AS min_price,
    first(strftime({to_local_time("ts")}, '%H:%M') ORDER BY real_price, ts) AS min_time,
    max(real_price) AS max_price,
    first(strftime({to_local_time("ts")}, '%H:%M') ORDER BY real_price DESC, ts) AS max_time
FROM ({DATED_TIMELINES})
WHERE real_price IS NOT NULL AND {to_local_time("ts")}::DATE = {to_local_time("as_of")}::DATE
GROUP BY ALL"""

PRINTED_TIMELINES = f"""
SELECT document_id, ts,
    row_number() OVER (PARTITION BY document_id ORDER BY ts DESC)::INT AS position,
    {format_local_time("ts", " ")} AS local_time,
    printf('%.2f', real_price) AS real_text, printf('%.2f', pred_price) AS pred_text
FROM ({DATED_TIMELINES})"""

_RESIDUALS = f"""
SELECT zone, real_price - pred_price AS residual FROM ({_ENTRIES}) WHERE residual IS NOT NULL"""

RESIDUAL_HISTOGRAM = f"""
WITH residuals AS ({_RESIDUALS}),
ranges AS (
    SELECT zone, CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS padding,
        min(residual) - padding AS low, max(residual) + padding AS high
    FROM residuals GROUP BY zone
),
bins AS (
    SELECT zone, bin::INT AS bin, low + (bin - 1) * (high - low) / 100 AS bin_low,
        CASE WHEN bin = 100 THEN high ELSE low + bin * (high - low) / 100 END AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 100)) AS bin FROM ranges)
)
SELECT zone, bin, bin_low, bin_high,
    count(*) FILTER (residual + 1e-9 >= bin_low AND (residual + 1e-9 < bin_high OR bin = 100))
        AS row_count
FROM bins JOIN residuals USING (zone) GROUP BY ALL"""

RESIDUAL_DENSITY = f"""
WITH residuals AS ({_RESIDUALS}),
grids AS (
    SELECT zone, min(residual) AS low, max(residual) AS high,
        stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth,
        unnest(generate_series(1, 200))::INT AS point
    FROM residuals GROUP BY zone HAVING low < high
)
SELECT zone, point, x, CASE WHEN estimate < 1e-12 THEN 0 ELSE estimate END AS density, bandwidth
FROM (
    SELECT zone, point, x, bandwidth,
        avg(exp(-0.5 * pow((x - residual) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi())))
            AS estimate
    FROM (SELECT *, low + (point - 1) * (high - low) / 199 AS x FROM grids)
    JOIN residuals USING (zone) GROUP BY ALL
)"""

ERRORS_BY_LEAD = f"""
WITH hours AS (
    SELECT *,
        arg_max(real_price, (as_of, document_id)) OVER (PARTITION BY zone, ts) AS actual
    FROM ({DATED_TIMELINES})
)
SELECT zone, ({to_local_time("ts")}::DATE - {to_local_time("as_of")}::DATE)::INT AS lead_days,
    count(*) AS forecasts, count(actual) AS scored,
    avg(abs(actual - pred_price)) AS mae, avg(actual - pred_price) AS bias
FROM hours WHERE segment = 'forecast' AND pred_price IS NOT NULL GROUP BY ALL"""
