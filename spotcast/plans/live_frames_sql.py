"""DuckDB SQL for the stages that transform raw API responses into scoring input."""

from spotcast.market import FEATURES, GRID_MEASURES, INPUT_MEASURES, WEATHER_MEASURES
from spotcast.plans.fragments_sql import (
    HOUR,
    RUNS,
    after_midnight,
    hourly_spine,
    each,
    finite_or_null,
    interpolated,
    json_array,
    json_number,
    format_local_time,
    parse_offset_timestamp,
    utc,
    with_features,
)

RUN_WINDOWS = f"""
SELECT run_id, zone,
    {after_midnight(0)} AS day_start,
    {after_midnight(-313)} AS price_start,
    {after_midnight(-192)} AS grid_start,
    {after_midnight(-168)} AS history_start,
    {after_midnight(12)} AS outlook_start,
    {after_midnight(71)} AS scoring_end,
    {after_midnight(95)} AS fetch_end,
    strftime(grid_start, '%Y-%m-%dT%H:%M:%SZ') AS request_start,
    strftime(fetch_end, '%Y-%m-%dT%H:%M:%SZ') AS request_end,
    {format_local_time("as_of")} AS as_of_local
FROM {RUNS}"""

GRID_RECORDS = f"""
SELECT response_id, run_id, dataset_code,
    date_trunc('hour', {parse_offset_timestamp("json_extract_string(record, '$.startTime')")}) AS ts,
    {json_number("record", "value")} AS value
FROM (
    SELECT response_id, run_id, dataset_code, unnest({json_array("body", "data")}) AS record
    FROM grid_responses WHERE http_status < 400 AND dataset_code IN (166, 188, 245, 248)
)
WHERE ts IS NOT NULL"""

_FORWARD_FILL_NUCLEAR = """* REPLACE (
    last_value(nuclear_mw IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY ts) AS nuclear_mw
)"""

GRID_COLUMNS = f"""
WITH records AS ({GRID_RECORDS})
SELECT {_FORWARD_FILL_NUCLEAR} FROM (
    SELECT run_id, ts,
        avg(value) FILTER (dataset_code = 188) AS nuclear_mw,
        avg(value) FILTER (dataset_code = 245) AS wind_forecast_72h_mw,
        avg(value) FILTER (dataset_code = 166) AS consumption_forecast_72h_mw,
        avg(value) FILTER (dataset_code = 248) AS solar_forecast_72h_mw
    FROM {hourly_spine("records", "run_id, dataset_code")}
    LEFT JOIN records USING (run_id, dataset_code, ts)
    GROUP BY ALL
)"""

_WEATHER_HOURS = f"""
WITH signals AS (
    SELECT run_id, seq, {utc("ts")} AS ts,
        stations['Helsinki']['Wind speed'].value AS wind_helsinki,
        stations['Helsinki']['Air temperature'].value AS temp_helsinki,
        stations['Pori']['Wind speed'].value AS wind_pori,
        stations['Pori']['Air temperature'].value AS temp_pori
    FROM weather_forecasts
),
steps AS (
    SELECT run_id, ts, {each("arg_min({0}, seq) FILTER (isfinite({0})) AS {0}", WEATHER_MEASURES)}
    FROM signals GROUP BY ALL
),
means AS (
    SELECT run_id, date_trunc('hour', ts) AS ts, {each("avg({0}) AS {0}", WEATHER_MEASURES)}
    FROM steps GROUP BY ALL
)
FROM {hourly_spine("means", "run_id")} LEFT JOIN means USING (run_id, ts)"""

WEATHER_COLUMNS = interpolated(
    _WEATHER_HOURS, "run_id", WEATHER_MEASURES, leading=False
)

PRICE_WINDOWS = f"""
WITH means AS (
    SELECT run_id, zone, date_trunc('hour', {utc("ts")}) AS ts, avg({finite_or_null("price")}) AS price
    FROM price_quotes JOIN {RUNS} USING (run_id)
    WHERE {utc("ts")} BETWEEN {after_midnight(-313)} AND {after_midnight(95)}
    GROUP BY ALL
)
FROM {hourly_spine("means", "run_id, zone")} LEFT JOIN means USING (run_id, zone, ts)"""

RUN_HEALTH = f"""
SELECT run_id, zone, coalesce(feeds, 0) AS grid_feeds, coalesce(signals, 0) AS weather_signals,
    coalesce(failures, 0) AS failed_responses, coalesce(hours, 0) AS price_hours, latest_price_ts,
    {after_midnight(95)} AS horizon_end,
    date_diff('hour', latest_price_ts, horizon_end)::INT AS unpriced_hours,
    CASE WHEN hours IS NULL THEN 'failed' WHEN feeds = 4 AND signals = 4 THEN 'ok'
        ELSE 'degraded' END AS status
FROM {RUNS}
LEFT JOIN (
    SELECT run_id, {each("(count({0}) > 0)::INT", GRID_MEASURES, " + ")} AS feeds
    FROM ({GRID_COLUMNS}) GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, {each("(count({0}) > 0)::INT", WEATHER_MEASURES, " + ")} AS signals
    FROM ({WEATHER_COLUMNS}) GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS failures
    FROM grid_responses ANTI JOIN ({GRID_RECORDS}) USING (response_id)
    WHERE dataset_code IN (166, 188, 245, 248) GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS hours, max(ts) AS latest_price_ts
    FROM ({PRICE_WINDOWS}) GROUP BY run_id
) USING (run_id)"""

INFERENCE_FRAMES = f"""
WITH prices AS ({PRICE_WINDOWS}),
planned AS (
    SELECT run_id, zone,
        unnest(generate_series({after_midnight(-168)}, {after_midnight(95)}, {HOUR})) AS ts
    FROM {RUNS} SEMI JOIN prices USING (run_id)
)
SELECT {_FORWARD_FILL_NUCLEAR} FROM (
    SELECT run_id, zone, ts, price, {each("{0}", INPUT_MEASURES)}
    FROM planned
    LEFT JOIN ({WEATHER_COLUMNS}) USING (run_id, ts)
    LEFT JOIN ({GRID_COLUMNS}) USING (run_id, ts)
    FULL JOIN prices USING (run_id, zone, ts)
)"""

SERVING_FEATURES = with_features(INFERENCE_FRAMES, "run_id", nuclear_lag=0)

_ZERO_IF_MISSING = (
    "CASE WHEN count({0}) OVER (PARTITION BY run_id) = 0 THEN 0 ELSE {0} END AS {0}"
)

SCORING_ROWS = f"""
WITH frames AS (
    SELECT * REPLACE ({each(_ZERO_IF_MISSING, INPUT_MEASURES)})
    FROM ({SERVING_FEATURES}) JOIN {RUNS} USING (run_id, zone)
)
SELECT run_id, segment, ts, {each("{0}::DOUBLE AS {0}", FEATURES)} FROM (
    SELECT *, 'history' AS segment FROM frames WHERE ts BETWEEN {after_midnight(-168)} AND as_of
    UNION ALL
    SELECT *, 'forecast' FROM frames WHERE ts BETWEEN as_of AND {after_midnight(71)}
)"""
