"""Build the suffix array and longest common prefix (LCP) array for one shard of text.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009), and LCP values are computed
in text order from the irreducible ones (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from __future__ import annotations

import numpy as np

from foldsmith.llm.arrays import sliding_uint64, ragged_range, find_run_starts

EMPTY = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. `text` is signed integers, all positive but a final 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from unsorted leftmost S-type (LMS) suffixes sorts the LMS substrings, which is enough to rank them.
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks[order[-1]] + 1 < len(ranks):
        order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive LMS positions, given their sorted order."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~differs)[1:]
    pairs = np.repeat(same_length, lengths[same_length])
    offsets = ragged_range(lengths[same_length])
    differs[
        pairs[text[starts[pairs] + offsets] != text[starts[pairs - 1] + offsets]]
    ] = True
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the seeds, then the S-type suffixes from those, and merge them by bucket."""
    is_induced = np.append(is_s_type[:-1], False)
    l_suffixes = _induce_pass(text, ~is_s_type, seeds)
    s_suffixes = _induce_pass(
        text.max() - text, is_induced, l_suffixes[is_induced[l_suffixes - 1]][::-1]
    )
    # Within each symbol's bucket, L-type suffixes come first.
    bucket_sizes = np.bincount(2 * text.astype(np.int64) + is_s_type)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = l_suffixes, np.append(
        len(text) - 1, s_suffixes[::-1]
    )
    return suffix_array


def _induce_pass(
    text: np.ndarray, should_induce: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, inserting each predecessor marked in `should_induce` at its bucket's head.

    All slots before the first empty one are final, so they are processed as one vectorised chunk.
    """
    n_induced = np.bincount(text[should_induce], minlength=text.max() + 1)
    bucket_sizes = n_induced + np.bincount(text[seeds], minlength=len(n_induced))
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    slots = np.full(bucket_sizes.sum(), EMPTY)
    slots[np.arange(len(seeds)) + np.cumsum(n_induced)[text[seeds]]] = seeds
    is_induced = slots == EMPTY
    prev_symbol = np.roll(np.where(should_induce, text, EMPTY), 1)
    cursor, lookahead = 0, 64
    while cursor < len(slots):
        chunk = slots[cursor : cursor + lookahead]
        if chunk[first_empty := chunk.argmin()] == EMPTY:
            chunk = chunk[:first_empty]
        cursor = cursor + len(chunk)
        lookahead = 4 * len(chunk) + 256
        symbols = prev_symbol[chunk]
        order = symbols.argsort(kind="stable")[np.count_nonzero(symbols == EMPTY) :]
        symbols = symbols[order].astype(np.int64)
        targets = (
            bucket_heads[symbols]
            + np.arange(len(order))
            - symbols.searchsorted(symbols)
        )
        slots[targets] = chunk[order] - 1
        bucket_heads[symbols] = targets + 1
    return slots[is_induced]


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each text position, return the preceding suffix in sorted order and the length of their common prefix."""
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    # If both suffixes are preceded by the same symbol, the LCP is reducible: it ends where the previous one did.
    irreducible = np.flatnonzero(np.roll(text, 1) != text[prev_suffix - 1])
    ends = irreducible.copy()
    shifts = prev_suffix[irreducible] - irreducible
    for symbols, step in (sliding_uint64(text).copy(), 8 // text.itemsize), (text, 1):
        active = np.arange(len(ends))
        while len(active):
            active = active[
                symbols[ends[active]] == symbols[ends[active] + shifts[active]]
            ]
            ends[active] += step
    prefix_ends = np.arange(len(text))
    prefix_ends[irreducible] = ends
    return prev_suffix, np.maximum.accumulate(prefix_ends) - np.arange(len(text))
