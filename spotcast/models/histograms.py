"""Executor-side boosting routines: feature binning, tree traversal and per-node histograms.

The module is pickled by value, so executors need NumPy but not this package.

A tree is three arrays over its nodes, which are numbered in level order: the ``feature`` that a
node splits on, the highest bin ``cut`` that goes left, and the ``left`` child. The right child is
``left + 1``, and a leaf is its own left child. ``levels`` holds the first node of each level and
the node count, and ``value`` holds each node's prediction.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from types import SimpleNamespace as Tree

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
BLOCK_ROWS = 100_000
LABEL_QUANTISATION_STEPS = 1 << 16

SplitMaskFn = Callable[[int, int], np.ndarray]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into blocks large enough for NumPy that still fit in the CPU cache."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def binned(points: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index per feature and point: the number of edges below the value."""
    return np.array(list(map(np.searchsorted, edges, points.T)), np.uint8)


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Bit-pack 5-bit bin indices, storing a third of the features in the others' high bits."""
    num_embedded = len(bins) // 3
    packed_bins = bins[num_embedded:].copy()
    packed_bins[:num_embedded] |= bins[:num_embedded] << 5
    packed_bins[num_embedded : 2 * num_embedded] |= bins[:num_embedded] >> 3 << 5
    return packed_bins


def unpack_bins(packed_bins: np.ndarray, num_features: int) -> np.ndarray:
    """Restore the bin indices of ``num_features`` features from the output of ``pack_bins``."""
    num_embedded = num_features // 3
    bins = np.empty((num_features, packed_bins.shape[1]), np.uint8)
    for feature in range(num_embedded):
        bins[feature] = (
            packed_bins[feature] >> 5 | packed_bins[num_embedded + feature] >> 5 << 3
        )
    np.bitwise_and(packed_bins, MAX_BINS - 1, out=bins[num_embedded:])
    return bins


def make_split_mask_fn(bins: np.ndarray) -> SplitMaskFn:
    """Return a function that maps a feature and threshold to a bitmask of the rows going right.

    Results are memoised, so trees that share the function evaluate each split only once.
    """
    return cache(lambda feature, threshold: np.packbits(bins[feature] > threshold))


def predict_leaves(
    tree: Tree, bins: np.ndarray, mask_fn: SplitMaskFn | None = None
) -> np.ndarray:
    """Return the leaf index of every row."""
    all_rows = np.ones(bins.shape[1], bool)
    return _leaf_codes(
        tree, range(len(tree.left)), all_rows, mask_fn or make_split_mask_fn(bins)
    )


def subtract_predictions(
    trees: Iterable[Tree], residuals: np.ndarray, bins: np.ndarray, mask_fn: SplitMaskFn
) -> np.ndarray:
    """Return the residuals after subtracting the trees' predictions."""
    for tree in trees:
        residuals = residuals - tree.value.astype(residuals.dtype).take(
            predict_leaves(tree, bins, mask_fn)
        )
    return residuals


def encode_row_state(keys: np.ndarray, residuals: np.ndarray, request: tuple) -> tuple:
    """Encode a tree's per-row inputs as two bitmasks: sampled rows and residual signs.

    The first tree needs the full residuals, which are returned in place of the signs.
    """
    *_, is_first_tree, multiplier, sample_threshold = request
    sample_mask = np.packbits(keys * multiplier <= sample_threshold)
    return sample_mask, residuals if is_first_tree else np.packbits(residuals >= 0)


def block_histograms(
    bins: np.ndarray, row_states: Mapping[int, tuple], requests: Mapping[int, tuple]
) -> dict:
    """Compute ``node_histograms`` for each fit's request, from its ``encode_row_state`` output."""
    count, half = bins.shape[1], (len(bins) + 1) // 2
    paired_bins = bins[:half] * np.uint16(MAX_BINS)
    paired_bins[: len(bins) - half] += bins[half:]
    histograms, mask_fn = {}, make_split_mask_fn(bins)
    for fit_id, request in requests.items():
        (sample_mask, targets), (_, _, is_first_tree, *_) = row_states[fit_id], request
        if not is_first_tree:
            targets = np.unpackbits(targets, count=count).view(np.int8) - 1
        sample_mask = np.unpackbits(sample_mask, count=count)
        histograms["nodes", fit_id] = node_histograms(
            bins, sample_mask, targets, request, paired_bins, mask_fn
        )
    return histograms


def node_histograms(
    bins: np.ndarray,
    sample_mask: np.ndarray,
    residuals: np.ndarray,
    request: tuple,
    paired_bins: np.ndarray | None = None,
    mask_fn: SplitMaskFn | None = None,
) -> np.ndarray:
    """Return the sampled rows' count and target sum, per requested node, feature and bin.

    The first tree's target is the label quantised by ``LABEL_QUANTISATION_STEPS``; later trees use
    the residual's sign. Sums are thus integers and do not depend on summation order. With
    ``paired_bins``, the joint bin indices of feature pairs, large nodes need half as many passes.
    """
    tree, requested_nodes, is_first_tree, *_ = request
    count = len(requested_nodes)
    node_codes = np.zeros(len(tree.left), int)
    node_codes[requested_nodes] = np.arange(1, count + 1)
    groups = _leaf_codes(
        tree, node_codes.tolist(), sample_mask > 0, mask_fn or make_split_mask_fn(bins)
    )
    row_indices, groups = np.flatnonzero(groups > 0), groups - 1

    if is_first_tree:
        groups, weights = (
            groups.take(row_indices),
            residuals.take(row_indices).astype(float) * LABEL_QUANTISATION_STEPS,
        )
        return np.stack(
            [
                _build_histograms(bins, row_indices, groups, count, w)
                for w in (None, np.rint(weights))
            ]
        )
    groups = (2 * groups + (residuals >= 0).view(np.uint8)).take(row_indices)
    if paired_bins is not None and len(row_indices) >= 2 * count * MAX_BINS**2:
        histograms = _build_paired_histograms(
            paired_bins, row_indices, groups, 2 * count
        )[:, : len(bins)]
    else:
        histograms = _build_histograms(bins, row_indices, groups, 2 * count, None)
    negative = histograms[0::2]
    non_negative = histograms[1::2]
    return np.stack([non_negative + negative, non_negative - negative])


def _leaf_codes(
    tree: Tree, codes: Sequence[int], row_mask: np.ndarray, mask_fn: SplitMaskFn
) -> np.ndarray:
    """Return the leaf code of each row selected by ``row_mask``, and 0 for all other rows.

    The traversal tracks rows as bitmasks and skips subtrees whose codes are all 0.
    """
    feature = tree.feature.tolist()
    threshold = tree.cut.tolist()
    left = tree.left.tolist()
    should_visit, max_code = list(codes), max(codes)
    for node in reversed(range(len(left))):
        if left[node] != node:
            should_visit[node] = (
                should_visit[left[node]] or should_visit[left[node] + 1]
            )

    node_mask = np.packbits(row_mask)
    stack = [(0, node_mask)]
    bit_planes = [np.zeros_like(node_mask)] * max_code.bit_length()
    while stack:
        node, node_mask = stack.pop()
        if not should_visit[node]:
            continue
        if left[node] != node:
            right_mask = node_mask & mask_fn(feature[node], threshold[node])
            stack += (left[node], node_mask ^ right_mask), (left[node] + 1, right_mask)
            continue
        for bit, plane in enumerate(bit_planes):
            if codes[node] >> bit & 1:
                bit_planes[bit] = plane | node_mask

    # The dtype leaves room for one more bit.
    row_codes = np.zeros(len(row_mask), np.min_scalar_type(2 * max_code))
    for plane in reversed(bit_planes):
        row_codes = 2 * row_codes + np.unpackbits(plane, count=len(row_mask))
    return row_codes


def _build_histograms(
    bins: np.ndarray,
    row_indices: np.ndarray,
    groups: np.ndarray,
    count: int,
    weights: np.ndarray | None,
) -> np.ndarray:
    """Count the selected rows, or sum their weights, per group, feature and bin."""
    offsets = groups.astype(np.min_scalar_type(count * MAX_BINS)) * MAX_BINS
    histograms = np.empty((count, len(bins), MAX_BINS), np.int64)
    for feature, column in enumerate(bins):
        bin_totals = np.bincount(
            offsets + column.take(row_indices), weights, count * MAX_BINS
        )
        histograms[:, feature] = bin_totals.reshape(count, MAX_BINS)
    return histograms


def _build_paired_histograms(
    paired_bins: np.ndarray, row_indices: np.ndarray, groups: np.ndarray, count: int
) -> np.ndarray:
    """Count rows like ``_build_histograms``, for the pairs' first features, then their second."""
    offsets = groups.astype(np.min_scalar_type(count * MAX_BINS**2)) * MAX_BINS**2
    histograms = np.empty((count, 2, len(paired_bins), MAX_BINS), np.int64)
    for pair, column in enumerate(paired_bins):
        bin_totals = np.bincount(
            offsets + column.take(row_indices), None, count * MAX_BINS**2
        )
        joint_counts = bin_totals.reshape(count, MAX_BINS, MAX_BINS)
        histograms[:, 0, pair], histograms[:, 1, pair] = joint_counts.sum(
            axis=2
        ), joint_counts.sum(axis=1)
    return histograms.reshape(count, -1, MAX_BINS)
