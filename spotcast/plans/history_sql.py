"""DuckDB SQL equivalents of the historical data preparation stages, run on the landing tables."""

from spotcast.market import MEASURES
from spotcast.plans.fragments_sql import (
    hourly_spine,
    finite_or_null,
    interpolated,
    parse_decimal,
    parse_offset_timestamp,
    training_rows,
)

PARSED_GRID = f"""
SELECT zone, feed, {parse_offset_timestamp("start_time")} AS ts, {parse_decimal("reading")} AS value
FROM grid_readings"""

PARSED_WEATHER = f"""
SELECT zone, station,
    CASE WHEN obs_year BETWEEN 1 AND 9999
        AND regexp_full_match(time_utc, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
    THEN TRY_CAST(printf('%04d-%d-%d %s:00', obs_year, obs_month, obs_day, time_utc) AS TIMESTAMP)
    END AS ts,
    {parse_decimal("wind_speed")} AS wind,
    {parse_decimal("avg_temperature")} AS temp
FROM weather_observations"""

PARSED_PRICES = rf"""
SELECT line_id, file_name, map_code AS zone, {finite_or_null("price")} AS price,
    CASE WHEN ends_with(file_name, '.csv') AND map_code IS NOT NULL
        AND regexp_full_match(datetime_utc, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN TRY_CAST(datetime_utc AS TIMESTAMP) END AS ts
FROM price_lines"""

GRID_HOURLY = f"""
WITH means AS (
    SELECT zone, feed, date_trunc('hour', ts) AS ts, avg(value) AS value, count(value) AS readings
    FROM ({PARSED_GRID}) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT zone, feed, ts, value, coalesce(readings, 0) AS readings
FROM {hourly_spine("means", "zone, feed")} LEFT JOIN means USING (zone, feed, ts)"""

WEATHER_HOURLY = f"""
SELECT zone, station, date_trunc('hour', ts) AS ts, avg(wind) AS wind, avg(temp) AS temp
FROM ({PARSED_WEATHER}) WHERE ts IS NOT NULL GROUP BY ALL"""

PRICE_HOURLY = f"""
WITH means AS (
    SELECT zone, date_trunc('hour', ts) AS ts, avg(price) AS price, count(price) AS quotes
    FROM ({PARSED_PRICES}) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT zone, ts, price, coalesce(quotes, 0) AS quotes
FROM {hourly_spine("means", "zone")} LEFT JOIN means USING (zone, ts)"""

ALIGNED_HOURS = f"""
WITH grid AS ({GRID_HOURLY}), weather AS ({WEATHER_HOURLY})
SELECT zone, ts, price,
    helsinki.wind AS wind_helsinki, helsinki.temp AS temp_helsinki,
    pori.wind AS wind_pori, pori.temp AS temp_pori,
    nuclear.value AS nuclear_mw, wind_power.value AS wind_forecast_72h_mw,
    consumption.value AS consumption_forecast_72h_mw, solar.value AS solar_forecast_72h_mw
FROM ({PRICE_HOURLY})
JOIN (FROM weather WHERE station = 'helsinki') helsinki USING (zone, ts)
JOIN (FROM weather WHERE station = 'pori') pori USING (zone, ts)
LEFT JOIN (FROM grid WHERE feed = 'nuclear') nuclear USING (zone, ts)
LEFT JOIN (FROM grid WHERE feed = 'wind') wind_power USING (zone, ts)
LEFT JOIN (FROM grid WHERE feed = 'consumption') consumption USING (zone, ts)
LEFT JOIN (FROM grid WHERE feed = 'solar') solar USING (zone, ts)"""

FILLED_HOURS = interpolated(ALIGNED_HOURS, "zone", MEASURES)

HISTORY_FEATURES = training_rows(FILLED_HOURS)
