"""DuckDB SQL equivalents of the backtests that compare live runs with historical data."""

from spotcast.market import FEATURES
from spotcast.plans.fragments_sql import HOUR, RUNS, after_midnight, each
from spotcast.plans.history_sql import GRID_HOURLY, HISTORY_FEATURES
from spotcast.plans.live_frames_sql import SERVING_FEATURES

TRAIN_SERVE_SKEW = f"""
SELECT zone, feature, count(served) AS pairs, count(*) - count(served) AS serving_nulls,
    avg(served) AS serving_mean, avg(trained) FILTER (served IS NOT NULL) AS training_mean,
    avg(abs(served - trained)) AS mean_abs_difference
FROM (
    SELECT zone, unnest([{each("'{0}'", FEATURES)}]) AS feature,
        unnest([{each("serving.{0}", FEATURES)}]) AS served,
        unnest([{each("training.{0}", FEATURES)}]) AS trained
    FROM ({SERVING_FEATURES}) serving JOIN ({HISTORY_FEATURES}) training USING (zone, ts)
)
GROUP BY ALL"""

NUCLEAR_PERSISTENCE_ERRORS = f"""
WITH nuclear AS (FROM ({GRID_HOURLY}) WHERE feed = 'nuclear' AND value IS NOT NULL)
SELECT run_id, runs.zone, known.ts AS known_ts, known.value AS persisted_mw,
    count(actual.value) AS actual_hours, avg(abs(actual.value - known.value)) AS mae_mw
FROM {RUNS} runs
ASOF LEFT JOIN nuclear known ON runs.zone = known.zone AND as_of >= known.ts + {HOUR}
LEFT JOIN nuclear actual
    ON runs.zone = actual.zone AND actual.ts BETWEEN as_of AND {after_midnight(71)}
GROUP BY ALL"""
