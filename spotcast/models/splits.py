"""Time-based train, validation and test splits that prevent leakage of future data."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from spotcast.functions.clock import local_midnight
from spotcast.market import TEST_START, VALIDATION_START

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "val", "test")
_MAX_ROWS_PER_TASK = 1_000_000
_SMALL_FIT_TASKS = 8


def assign_split(
    validation_start: str = VALIDATION_START, test_start: str = TEST_START
) -> Column:
    """Return a row's split name based on ``ts``. Both boundary dates start at local midnight."""
    ts = col("ts")
    return (
        when(ts < local_midnight(lit(validation_start)), "train")
        .when(ts < local_midnight(lit(test_start)), "val")
        .otherwise("test")
    )


class Splits:
    """The time-based splits of a feature table. ``fitting`` is ``train`` plus ``val``."""

    def __init__(
        self,
        df: DataFrame,
        validation_start: str = VALIDATION_START,
        test_start: str = TEST_START,
    ) -> None:
        before_validation = col("ts") < local_midnight(lit(validation_start))
        before_test = col("ts") < local_midnight(lit(test_start))
        self.labelled = df.withColumn(
            "split", assign_split(validation_start, test_start)
        )
        self.train = df.filter(before_validation)
        self.val = df.filter(~before_validation & before_test)
        self.fitting = df.filter(before_test)
        self.test = df.filter(~before_test)

    def checked_sizes(self, required: Sequence[str] = SPLIT_NAMES) -> dict[str, int]:
        """Return each split's row count. Raises ``ValueError`` if a required split is empty."""
        counts = dict(self.labelled.groupBy("split").count().collect())
        sizes = {name: counts.get(name, 0) for name in SPLIT_NAMES}
        log.info("Rows per split: %s", sizes)
        if empty := [name for name in required if not sizes[name]]:
            raise ValueError(
                f"No feature rows in split {', '.join(empty)}; check the split dates"
            )
        return sizes


def repartition_deterministically(
    df: DataFrame, count: int, min_rows_per_task: int
) -> DataFrame:
    """Hash-partition ``count`` training rows by zone and timestamp, and sort each partition.

    Spark seeds its row sampling per partition, so this makes a fit independent of the input's
    storage layout and the cluster size. Iterative fits incur per-task overhead on every pass, so
    small inputs get few partitions.
    """
    small_fit_partitions = min(count // min_rows_per_task, _SMALL_FIT_TASKS)
    num_partitions = max(small_fit_partitions, math.ceil(count / _MAX_ROWS_PER_TASK), 1)
    return df.repartition(num_partitions, "zone", "ts").sortWithinPartitions(
        "zone", "ts"
    )
