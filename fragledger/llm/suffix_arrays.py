"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008).

The earlier suffix with the longest common prefix (LCP) with a given suffix is its nearest earlier
neighbour on either side in the suffix array. Here "earlier" means from an earlier document, and
suffixes are only compared up to a fixed depth.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix that has a smaller document id.

    Lengths are in bytes and capped at ``depth``. The suffixes begin at ``starts`` in ``data``, and
    each must have at least ``depth`` bytes.
    """
    n_suffixes = len(starts)
    factors = np.zeros(len(starts), np.int64)
    if not n_suffixes:
        return factors
    prefixes = np.ascontiguousarray(sliding_window_view(data, depth)[starts])
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth), n_suffixes, [None, pa.py_buffer(prefixes)]
    )
    suffix_array = np.asarray(pc.sort_indices(sort_keys)).view(np.int64)
    doc_ids_by_rank = doc_ids[suffix_array]
    next_smaller = n_suffixes - 1 - previous_smaller(doc_ids_by_rank[::-1])[::-1]
    for neighbours in (previous_smaller(doc_ids_by_rank), next_smaller):
        ranks = np.flatnonzero((neighbours >= 0) & (neighbours < n_suffixes))
        suffixes = suffix_array[ranks]
        candidates = suffix_array[neighbours[ranks]]
        below_depth = factors[suffixes] < depth
        suffixes = suffixes[below_depth]
        candidates = candidates[below_depth]
        lcp = _common_prefix_lengths(
            prefixes.take(suffixes, axis=0), prefixes.take(candidates, axis=0)
        )
        factors[suffixes] = np.maximum(factors[suffixes], lcp)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each value, or -1 if none.

    The search is vectorised over a min segment tree. Each query ascends until its left sibling
    contains a smaller value, then descends into that subtree.
    """
    levels, descent_starts = [], []
    minima = values
    pending = np.flatnonzero(np.minimum.accumulate(values) < values)
    while len(pending):
        nodes = pending >> len(levels)
        found = (nodes & 1 == 1) & (minima[nodes - 1] < values[pending])
        levels.append(minima)
        descent_starts.append((pending[found], nodes[found] - 1))
        minima = np.minimum(minima[:-1:2], minima[1::2])
        pending = pending[~found]

    queries = nodes = np.zeros(0, np.int64)
    for minima, (new_queries, start_nodes) in zip(
        reversed(levels), reversed(descent_starts)
    ):
        nodes = 2 * nodes + (minima[2 * nodes + 1] < values[queries])
        queries = np.append(queries, new_queries)
        nodes = np.append(nodes, start_nodes)
    result = np.full(len(values), -1)
    result[queries] = nodes
    return result


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)
