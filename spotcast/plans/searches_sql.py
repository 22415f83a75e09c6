"""DuckDB SQL that selects the training rows used to tune the kernel model."""

from spotcast.plans.baselines_sql import SPLIT_ROWS

RECENT_TRAINING_ROWS = f"""
SELECT zone, ts, row_number() OVER (PARTITION BY zone ORDER BY ts DESC)::INT AS recency, price
FROM ({SPLIT_ROWS}) WHERE split = 'train' QUALIFY recency <= 10000"""
