"""DuckDB SQL equivalents of the exact exploratory statistics."""

from spotcast.market import FEATURES
from spotcast.plans.fragments_sql import each, to_local_time
from spotcast.plans.hourly_series_sql import FILLED_SERIES, TRAINING_FEATURES

_COLUMNS = ("price", *FEATURES)

_FEATURE_VALUES = f"""
FROM (SELECT zone, ts, {each("{0}::DOUBLE AS {0}", _COLUMNS)} FROM ({TRAINING_FEATURES}))
UNPIVOT (value FOR column_name IN ({each("{0}", _COLUMNS)}))"""

FEATURE_SUMMARIES = f"""
SELECT zone, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM ({_FEATURE_VALUES}) GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({_FEATURE_VALUES})
SELECT zone, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (zone, ts) GROUP BY ALL"""

PRICE_CORRELATION_RANKING = f"""
SELECT zone, column_a AS column_name, correlation,
    row_number() OVER (PARTITION BY zone ORDER BY correlation DESC NULLS LAST, column_a)::INT
        AS position
FROM ({FEATURE_CORRELATIONS}) WHERE column_b = 'price'"""


def _price_box_statistics(keys: str, calendar_exprs: str) -> str:
    return f"""
    WITH prices AS (
        SELECT zone, {calendar_exprs}, price
        FROM (SELECT *, {to_local_time("ts")} AS clock FROM ({FILLED_SERIES})) WHERE price IS NOT NULL
    ),
    boxes AS (
        SELECT {keys}, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
            quantile_cont(price, 0.75) AS q3
        FROM prices GROUP BY ALL
    )
    SELECT {keys}, count(*) AS n, q1, median, q3,
        least(min(price) FILTER (inside), q1) AS whisker_low,
        greatest(max(price) FILTER (inside), q3) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *,
            price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM prices JOIN boxes USING ({keys})
    )
    GROUP BY {keys}, q1, median, q3"""


PRICE_BOXES_BY_HOUR = _price_box_statistics("zone, hour", "hour(clock)::INT AS hour")

PRICE_BOXES_BY_WEEKDAY = _price_box_statistics(
    "zone, day_of_week, day_name",
    "(isodow(clock) - 1)::INT AS day_of_week, dayname(clock) AS day_name",
)

PRICE_BOXES_BY_MONTH = _price_box_statistics(
    "zone, month, month_name",
    "month(clock)::INT AS month, monthname(clock) AS month_name",
)

DAILY_PRICE_TREND = f"""
WITH means AS (
    SELECT zone, {to_local_time("ts")}::DATE AS day, count(price) AS hours, avg(price) AS mean_price
    FROM ({FILLED_SERIES}) GROUP BY ALL
),
calendar AS (
    SELECT zone, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM means GROUP BY zone
)
SELECT zone, day, coalesce(hours, 0) AS hours, mean_price,
    CASE WHEN count(mean_price) OVER seven = 7 THEN avg(mean_price) OVER seven END AS trend_7d
FROM calendar LEFT JOIN means USING (zone, day)
WINDOW seven AS (PARTITION BY zone ORDER BY day ROWS 6 PRECEDING)"""

PEAK_PRICE_DAYS = f"""
SELECT zone, min(day) AS peak_day, peak_price, arg_min(hours, day) AS hours
FROM (SELECT *, max(mean_price) OVER (PARTITION BY zone) AS peak_price FROM ({DAILY_PRICE_TREND}))
WHERE mean_price >= peak_price - 1e-9 GROUP BY ALL"""

ZONE_HEADLINES = f"""
SELECT zone, series.hours, coalesce(feature_rows, 0) AS feature_rows, mean_price, peak_day,
    peak_price, latest_trend, highest_hour_median, correlation AS residual_demand_correlation
FROM (
    SELECT zone, count(*) AS hours, avg(price) AS mean_price FROM ({FILLED_SERIES}) GROUP BY zone
) series
LEFT JOIN (
    SELECT zone, count(*) AS feature_rows FROM ({TRAINING_FEATURES}) GROUP BY zone
) USING (zone)
LEFT JOIN ({PEAK_PRICE_DAYS}) USING (zone)
LEFT JOIN (
    SELECT zone, arg_max_null(trend_7d, day) AS latest_trend
    FROM ({DAILY_PRICE_TREND}) GROUP BY zone
) USING (zone)
LEFT JOIN (
    SELECT zone, max(median) AS highest_hour_median FROM ({PRICE_BOXES_BY_HOUR}) GROUP BY zone
) USING (zone)
LEFT JOIN (
    FROM ({PRICE_CORRELATION_RANKING}) WHERE column_name = 'residual_demand'
) USING (zone)"""
