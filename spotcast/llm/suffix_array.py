"""Suffix sorting by prefix doubling (Manber and Myers, 1993)."""

import numpy as np


def suffix_intervals(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` tokens, and each entry's interval id.

    Suffixes share an interval if and only if their longest common prefix is at least ``depth``.
    Within an interval, suffixes are ordered by their position in the text.
    """
    order, ranks = _sort_and_rank(tokens)
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:]
        order, ranks = _sort_and_rank(ranks << 32 | next_ranks)
        prefix_length += step
    return order, ranks[order]


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and their one-based dense ranks."""
    order = np.argsort(keys, kind="stable")
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new_key)
    return order, ranks
