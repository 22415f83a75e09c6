"""Gradient-boosted regression trees with absolute-error loss, grown from histograms.

Features are binned once and cached on the executors, alongside each fit's residuals. One Spark job
aggregates the histograms for the next level of all active trees, so the trials of a search share
their passes over the data. Serialising rows to Python costs more than building histograms, so only
a round's first pass reads everything; the others read the training rows' bins and row state (sample
mask and residual signs). Data small enough for one task needs no cross-task aggregation, so that
task grows whole trees in one job. The finished trees are converted to a Spark ML model.

The first tree is fitted to the label, and each later one to the sign of the residuals, so a round
moves a prediction by at most the learning rate, in label units. The label is therefore the
standardised price; on raw prices, boosting would converge very slowly.
"""

import copy
import math
import pickle
import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from spotcast.functions.numbers import to_double_array
from spotcast.market import PRICE, SEED
from spotcast.models.algebra import list_array_to_matrix
from spotcast.models.histograms import (
    MAX_BINS,
    Tree,
    binned,
    block_histograms,
    pack_bins,
    coalesce_batches,
    subtract_predictions,
    make_split_mask_fn,
    encode_row_state,
    unpack_bins,
)
from spotcast.models.scaling import Scaling, fit_scaling
from spotcast.models.trees import as_spark_model, grow_tree, grow_trees
from spotcast.storage import materialize

MAX_ROUNDS = 3000
# Default ``rounds`` for every job: the length of a plain fit, and the budget of a tuning trial. It
# is four times the early-stopping patience.
DEFAULT_ROUNDS = 200
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000
# Sample size for computing bin edges, as in Spark ML. All rows are still binned and fitted.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_ROUNDS_PER_CHECKPOINT = 10
# Above this many tasks, partial sums are tree-reduced on the executors first.
_MAX_DIRECT_SUMS = 64
# Rows are binned in their source partition, shuffled in chunks, then concatenated into blocks.
_PIECE_ROWS, _BLOCK_PIECES = 2_000, 100
# Above this many residuals per task, it is faster to cache a round's row state separately.
MAX_CARRIED_RESIDUALS = 500_000


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of a boosted model. If set, ``num_leaves`` caps the leaves per tree."""

    rounds: int
    learning_rate: float
    max_depth: int
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_leaf_rows: int = 1
    num_leaves: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.rounds <= MAX_ROUNDS:
            raise ValueError(f"rounds must lie in 1..{MAX_ROUNDS}, not {self.rounds}")


PRODUCTION_PARAMS = TreeParams(
    DEFAULT_ROUNDS, learning_rate=0.1, max_depth=4, row_fraction=0.8, min_leaf_rows=5
)
LEAF_LIMITED_PARAMS = TreeParams(
    DEFAULT_ROUNDS,
    learning_rate=0.05,
    max_depth=6,
    row_fraction=0.8,
    feature_fraction=0.8,
    num_leaves=60,
)


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees, and the scaling that converts their output back to a price.

    For a model fitted in this session, ``binned`` also holds the trees with bin-index thresholds,
    and each feature's bin edges.
    """

    scaling: Scaling
    params: TreeParams
    trees: GBTRegressionModel
    binned: tuple[list[Tree], list[np.ndarray]] | None = field(
        default=None, repr=False, compare=False
    )

    def predict(self, df: DataFrame, output: str = "pred_price") -> DataFrame:
        """Add the predicted price to every row."""
        centre, scale = label_scale(self.scaling)
        return (
            self.trees.transform(
                df.withColumn("_features", _feature_vector(self.scaling))
            )
            .withColumn(output, centre + scale * col("_prediction"))
            .drop("_features", "_prediction")
        )


@dataclass
class _FitState:
    """The trees of one fit so far, and the validation error after each."""

    params: TreeParams
    seed: int
    trees: list[Tree] = field(default_factory=list)
    curve: list[float] = field(default_factory=list)


class Booster:
    """Trainer that bins and caches data once for many fits. Longer fits resume shorter ones."""

    def __init__(
        self, train_df: DataFrame, validation_df: DataFrame | None = None
    ) -> None:
        self.spark = train_df.sparkSession
        self.scaling = fit_scaling(train_df)
        self._validation_rows = 0 if validation_df is None else validation_df.count()
        if validation_df is not None and not self._validation_rows:
            raise ValueError("There are no feature rows to validate on")
        self._edges = _compute_bin_edges(train_df, self.scaling)
        self._blocks = self._prepare(train_df, validation_df)
        self._bins = _cache_unbatched(
            self._blocks.map(lambda block: None if block[2] is None else block[0])
        )
        self._tasks = self._blocks.getNumPartitions()
        self._start_afresh()

    def sibling(self) -> "Booster":
        """Return a booster that shares the cached data and can fit concurrently with this one."""
        other = copy.copy(self)
        other._start_afresh()
        return other

    def fit(self, params: TreeParams, seed: int = SEED) -> BoostedModel:
        """Boost for exactly ``params.rounds`` rounds."""
        return self.fit_all([params], seed)[0]

    def fit_all(
        self, candidates: Sequence[TreeParams], seed: int = SEED
    ) -> list[BoostedModel]:
        """Fit one model per candidate, sharing passes over the data."""
        models = []
        for params, fit in zip(candidates, self._boost(candidates, seed), strict=True):
            trees = fit.trees[: params.rounds]
            spark_model = as_spark_model(self.spark, trees, self._edges)
            models.append(
                BoostedModel(self.scaling, params, spark_model, (trees, self._edges))
            )
        return models

    def learning_curve(self, params: TreeParams) -> list[float]:
        """Return the validation mean absolute error, in EUR/MWh, after each round."""
        return self.learning_curves([params])[0]

    def learning_curves(self, candidates: Sequence[TreeParams]) -> list[list[float]]:
        """Compute one learning curve per candidate, sharing passes over the data."""
        if not self._validation_rows:
            raise ValueError("There are no feature rows to validate on")
        fits = zip(candidates, self._boost(candidates, SEED), strict=True)
        return [fit.curve[: params.rounds] for params, fit in fits]

    def _start_afresh(self) -> None:
        self._fits: dict[int, _FitState] = {}
        self._numbers: dict[tuple[TreeParams, int], int] = {}
        # Per block and fit: the residuals after the fit's first ``_applied`` trees, the row state
        # for its next tree, and that tree's root histograms or the sum of the validation errors.
        self._state = _cache_unbatched(self._blocks.map(lambda block: ({}, {}, {})))
        self._applied: dict[int, int] = {}
        self._updates = 0
        self._lock = threading.Lock()

    def _prepare(self, train_df: DataFrame, validation_df: DataFrame | None) -> RDD:
        """Cache blocks of ``(bins, labels, sampling keys)``. Validation blocks have no keys."""
        (centre, scale), edges = label_scale(self.scaling), self._edges
        cores = self.spark.sparkContext.defaultParallelism
        num_rows = self.scaling.rows
        waves = math.ceil(num_rows / (cores * _MAX_ROWS_PER_TASK))
        num_partitions = max(min(num_rows // _MIN_ROWS_PER_TASK, cores * waves), 1)

        def select_inputs(df: DataFrame, is_train: bool) -> DataFrame:
            values = to_double_array(self.scaling.imputed())
            label = (col(PRICE) - centre) / scale
            return df.select(values, label, _row_key(), lit(is_train)).toDF(
                "x", "y", "key", "fits"
            )

        def bin_and_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                bins = pack_bins(binned(list_array_to_matrix(batch["x"]), edges))
                labels = batch["y"].to_numpy()
                keys = batch["key"].to_numpy().astype(np.uint32)
                arrays = (
                    bins,
                    labels,
                    keys,
                    batch["fits"].to_numpy(zero_copy_only=False),
                )
                starts = range(0, len(batch), _PIECE_ROWS)
                chunks = (
                    [array[..., start : start + _PIECE_ROWS] for array in arrays]
                    for start in starts
                )
                yield pa.record_batch({"piece": list(map(pickle.dumps, chunks))})

        def assemble_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                pickle.loads(chunk.as_py())
                for batch in batches
                for chunk in batch["piece"]
            )
            for group in batched(chunks, _BLOCK_PIECES):
                bins, labels, keys, is_train = map(np.hstack, zip(*group, strict=True))
                blocks = [
                    (
                        bins.compress(is_train, axis=1),
                        labels[is_train].astype(np.float32),
                        keys[is_train],
                    ),
                    (bins.compress(~is_train, axis=1), labels[~is_train], None),
                ]
                yield pa.record_batch(
                    {"block": [pickle.dumps(b) for b in blocks if len(b[1])]}
                )

        df = select_inputs(train_df, True)
        df = (
            df
            if validation_df is None
            else df.union(select_inputs(validation_df, False))
        )
        chunks_df = df.mapInArrow(bin_and_chunk, "piece binary").repartition(
            num_partitions
        )
        blocks_df = chunks_df.mapInArrow(assemble_blocks, "block binary")
        return _cache_unbatched(
            materialize(blocks_df).rdd.map(lambda row: pickle.loads(row.block))
        )

    def _boost(self, candidates: Sequence[TreeParams], seed: int) -> list[_FitState]:
        """Train each candidate up to its number of rounds, advancing all fits together."""
        with self._lock:
            fit_ids = []
            for params in candidates:
                cache_key = replace(params, rounds=1), seed
                fit_ids.append(self._numbers.setdefault(cache_key, len(self._numbers)))
                self._fits.setdefault(fit_ids[-1], _FitState(params, seed))

            fit_params, grown_ids = list(zip(fit_ids, candidates, strict=True)), set()
            num_rows = self.scaling.rows + self._validation_rows
            if self._tasks == 1 and num_rows < 2 * _MIN_ROWS_PER_TASK:
                self._grow_in_place(
                    dict(sorted((i, params.rounds) for i, params in fit_params))
                )
            while (
                active_ids := {
                    i for i, p in fit_params if len(self._fits[i].trees) < p.rounds
                }
            ) or grown_ids:
                self._round(active_ids, grown_ids)
                grown_ids = active_ids
            return [self._fits[fit_id] for fit_id in fit_ids]

    def _grow_in_place(self, target_rounds: Mapping[int, int]) -> None:
        """Train fits up to their target rounds in one job, when all data is in one partition."""
        fits, num_features, (_, scale) = (
            self._fits,
            len(self._edges),
            label_scale(self.scaling),
        )
        target_rounds = {
            i: rounds
            for i, rounds in target_rounds.items()
            if len(fits[i].trees) < rounds
        }
        if not target_rounds:
            return
        pending = {i: fits[i].trees[self._applied.get(i, 0) :] for i in target_rounds}
        settings = {i: SimpleNamespace(**vars(fits[i].params)) for i in target_rounds}
        grow_args = {
            i: (settings[i], range(len(fits[i].trees), target_rounds[i]), fits[i].seed)
            for i in target_rounds
        }

        def train_partition(
            pairs: Iterator[tuple],
        ) -> Iterator[tuple[dict, dict, dict]]:
            blocks = []
            residuals = {fit_id: [] for fit_id in grow_args}
            for (packed_bins, labels, keys), (prev_residuals, *_) in pairs:
                bins = unpack_bins(packed_bins, num_features)
                mask_fn = make_split_mask_fn(bins)
                blocks.append((bins, mask_fn, keys))
                for i in grow_args:
                    residuals[i].append(
                        subtract_predictions(
                            pending[i], prev_residuals.get(i, labels), bins, mask_fn
                        )
                    )
            results = {
                i: list(grow_trees(blocks, residuals[i], *grow_args[i]))
                for i in grow_args
            }
            for block_index in range(len(blocks)):
                yield {i: residuals[i][block_index] for i in grow_args}, {}, (
                    {} if block_index else results
                )

        prev_state = self._state
        self._keep(
            self._blocks.zip(prev_state).mapPartitions(train_partition), target_rounds
        )
        for fit_id, rounds in self._state.flatMap(
            lambda state: state[2].items()
        ).collect():
            for tree, error in rounds:
                fits[fit_id].trees.append(tree)
                if self._validation_rows:
                    fits[fit_id].curve.append(
                        float(scale * error / self._validation_rows)
                    )
        prev_state.unpersist()

    def _round(self, active_ids: set[int], eval_ids: set[int]) -> None:
        """Record validation errors for ``eval_ids``, then add a tree to each of ``active_ids``."""
        fits, (_, scale) = self._fits, label_scale(self.scaling)
        growers = {
            i: grow_tree(fits[i].params, len(fits[i].trees), fits[i].seed)
            for i in active_ids
        }
        requests = {fit_id: next(grower) for fit_id, grower in growers.items()}
        prev_state = self._state
        self._apply_trees(dict(requests), eval_ids)
        row_state_rdd = self._state
        if len(active_ids) * self.scaling.rows > MAX_CARRIED_RESIDUALS * self._tasks:
            row_state_rdd = _cache_unbatched(
                row_state_rdd.map(lambda state: (None, *state[1:]))
            )
        sums = self._add_up(row_state_rdd.map(lambda state: state[2]))
        prev_state.unpersist()
        for fit_id in eval_ids if self._validation_rows else ():
            fits[fit_id].curve.append(
                float(scale * sums["error", fit_id] / self._validation_rows)
            )
        bins_with_state = self._bins.zip(row_state_rdd)
        while requests:
            for fit_id in list(requests):
                try:
                    requests[fit_id] = growers[fit_id].send(sums["nodes", fit_id])
                except StopIteration as finished:
                    fits[fit_id].trees.append(finished.value)
                    del requests[fit_id]
            if requests:
                sums = self._count_level(bins_with_state, requests)
        if row_state_rdd is not self._state:
            row_state_rdd.unpersist()

    def _apply_trees(
        self, root_requests: Mapping[int, tuple], eval_ids: set[int]
    ) -> None:
        """Update the state of the fits in ``root_requests`` or ``eval_ids``, and drop the rest."""
        fit_ids = root_requests.keys() | eval_ids
        num_features = len(self._edges)
        pending = {i: self._fits[i].trees[self._applied.get(i, 0) :] for i in fit_ids}

        def update_block_state(pair: tuple) -> tuple[dict, dict, dict]:
            (packed_bins, labels, keys), (prev_residuals, *_) = pair
            bins = unpack_bins(packed_bins, num_features)
            mask_fn = make_split_mask_fn(bins)
            residuals = {
                i: subtract_predictions(
                    pending[i], prev_residuals.get(i, labels), bins, mask_fn
                )
                for i in pending
            }
            if keys is None:
                return (
                    residuals,
                    {},
                    {("error", i): np.abs(residuals[i]).sum() for i in eval_ids},
                )
            row_states = {
                i: encode_row_state(keys, residuals[i], request)
                for i, request in root_requests.items()
            }
            return (
                residuals,
                row_states,
                block_histograms(bins, row_states, root_requests),
            )

        applied_counts = {fit_id: len(self._fits[fit_id].trees) for fit_id in fit_ids}
        self._keep(
            self._blocks.zip(self._state).map(update_block_state), applied_counts
        )

    def _keep(self, state: RDD, applied_counts: dict[int, int]) -> None:
        self._state, self._applied = _cache_unbatched(state), applied_counts
        self._updates += 1
        if self._updates % _ROUNDS_PER_CHECKPOINT == 0:
            self._state.checkpoint()

    def _count_level(self, bins_with_state: RDD, requests: Mapping[int, tuple]) -> dict:
        """Compute the requested histograms in one pass over the training bins and row state."""
        num_features = len(self._edges)

        def compute_histograms(pair: tuple) -> dict:
            packed_bins, (_, row_states, _) = pair
            return (
                block_histograms(
                    unpack_bins(packed_bins, num_features), row_states, requests
                )
                if row_states
                else {}
            )

        return self._add_up(bins_with_state.map(compute_histograms))

    def _add_up(self, block_sums: RDD) -> dict:
        """Aggregate the per-block sums by key."""

        def merge_sums(acc: dict, partial: dict) -> dict:
            for key in partial.keys() & acc.keys():
                partial[key] = np.add(
                    acc[key], partial[key], dtype=np.result_type(partial[key], int)
                )
            return acc | partial

        def downcast(sums: np.ndarray) -> np.ndarray:
            return (
                sums.astype(np.min_scalar_type(-1 - np.abs(sums).max()))
                if sums.ndim
                else sums
            )

        def sum_partition(blocks: Iterator[dict]) -> Iterator[dict]:
            yield {
                key: downcast(sums)
                for key, sums in reduce(merge_sums, blocks, {}).items()
            }

        partition_sums = block_sums.mapPartitions(sum_partition)
        if self._tasks > _MAX_DIRECT_SUMS:
            return partition_sums.treeReduce(merge_sums)
        return reduce(merge_sums, partition_sums.collect())


def _cache_unbatched(rdd: RDD) -> RDD:
    """Persist with one element per batch; ``zip`` would otherwise rebatch on every pass."""
    unbatched = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _row_key() -> Column:
    """Hash a row's zone and timestamp, so that sampling is independent of the storage layout."""
    return xxhash64(lit(SEED), "zone", "ts")


def _compute_bin_edges(df: DataFrame, scaling: Scaling) -> list[np.ndarray]:
    """Return each feature's edges for up to ``MAX_BINS`` quantile bins, midway between values."""
    keyed_df = df.select(
        _row_key().alias("key"), to_double_array(scaling.imputed()).alias("x")
    )
    # Pre-filter on the hash so that each task need not contribute its own full top-k.
    sample_df = keyed_df.filter(
        col("key") / 2.0**64 + 0.5 <= 2 * _BIN_EDGE_SAMPLE_ROWS / scaling.rows
    )
    points = (
        sample_df.orderBy("key", "x")
        .limit(_BIN_EDGE_SAMPLE_ROWS)
        .toArrow()["x"]
        .combine_chunks()
    )
    edges = []
    for column in list_array_to_matrix(points).T:
        values, counts = np.unique(column, return_counts=True)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > MAX_BINS:
            ranks = np.searchsorted(
                counts.cumsum(), np.arange(1, MAX_BINS) * len(column) / MAX_BINS
            )
            lower_indices = np.unique(np.minimum(ranks, lower_indices[-1]))
        edges.append(values[lower_indices] / 2 + values[lower_indices + 1] / 2)
    return edges


def _feature_vector(scaling: Scaling) -> Column:
    return array_to_vector(to_double_array(scaling.imputed()))


def label_scale(scaling: Scaling) -> tuple[float, float]:
    """Return the label's centre and scale, rounded so that summation order cannot change a fit."""
    centre = scaling.price_mean
    scale = scaling.price_deviation or 1.0
    return float(f"{centre:.6g}"), float(f"{scale:.6g}")
