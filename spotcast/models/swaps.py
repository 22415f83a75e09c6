"""Rescore a boosted model with one feature swapped, re-evaluating only the trees that split on it.

The module is pickled by value, so executors need NumPy but not this package.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from spotcast.models.algebra import matrix_to_list_array, list_array_to_matrix
from spotcast.models.boosting import BoostedModel, label_scale
from spotcast.models.histograms import (
    MAX_BINS,
    SplitMaskFn,
    Tree,
    binned,
    predict_leaves,
    coalesce_batches,
    make_split_mask_fn,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def feature_swap_deltas(
    model: BoostedModel, original_col: str, donor_col: str
) -> Column:
    """Return the prediction delta per feature when its value comes from the ``donor_col`` array."""
    (trees, edges), (_, scale) = model.binned, label_scale(model.scaling)

    @arrow_udf("array<double>")
    def compute_deltas(pairs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in coalesce_batches(map(pa.RecordBatch.from_struct_array, pairs)):
            bins = [
                binned(list_array_to_matrix(column), edges) for column in block.columns
            ]
            yield matrix_to_list_array(scale * _compute_swap_deltas(trees, *bins).T)

    # Mark the UDF nondeterministic so that filter pushdown cannot evaluate it a second time.
    return compute_deltas.asNondeterministic()(struct(original_col, donor_col))


def _compute_swap_deltas(
    trees: Sequence[Tree], bins: np.ndarray, donor_bins: np.ndarray
) -> np.ndarray:
    """Return, per feature and row, the change in the trees' sum from swapping only that feature."""
    deltas = np.zeros(bins.shape)
    mask_fn = make_split_mask_fn(bins)
    donor_mask_fn = make_split_mask_fn(donor_bins)

    def make_swapped_mask_fn(swapped_feature: int) -> SplitMaskFn:
        return lambda split_feature, threshold: (
            donor_mask_fn if split_feature == swapped_feature else mask_fn
        )(split_feature, threshold)

    for tree in trees:
        base_values = tree.value.take(predict_leaves(tree, bins, mask_fn))
        for feature in np.unique(tree.feature[tree.cut < MAX_BINS]).tolist():
            deltas[feature] += (
                tree.value.take(
                    predict_leaves(tree, bins, make_swapped_mask_fn(feature))
                )
                - base_values
            )
    return deltas
