"""DuckDB SQL equivalents of the chronological split, feature scaling and naive baselines."""

from spotcast.market import FEATURES
from spotcast.plans.fragments_sql import SPLIT, each
from spotcast.plans.hourly_series_sql import TRAINING_FEATURES

SPLIT_ROWS = f"SELECT *, {SPLIT} AS split FROM ({TRAINING_FEATURES})"

SPLIT_SIZES = f"""
SELECT zone, split, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(price) AS mean_price
FROM ({SPLIT_ROWS}) GROUP BY ALL"""

NAIVE_ERRORS = f"""
SELECT zone, count(*) AS test_rows, any_value(zone_mean) AS train_mean,
    avg(abs(price - zone_mean)) AS mae_mean, avg(abs(price - price_lag_24)) AS mae_persistence,
    1 - mae_persistence / nullif(mae_mean, 0) AS improvement
FROM (
    SELECT *, avg(price) FILTER (split = 'train') OVER (PARTITION BY zone) AS zone_mean
    FROM ({SPLIT_ROWS})
)
WHERE split = 'test' GROUP BY zone"""

_Z_SCORE = """
    ({0} - avg({0}) FILTER (split <> 'test') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (split <> 'test') OVER (), 0), 1) AS {0}"""

Z_SCORES = f"""
SELECT zone, ts, split, price, {each(_Z_SCORE, FEATURES)}
FROM ({SPLIT_ROWS}) QUALIFY bool_or(split <> 'test') OVER ()"""
