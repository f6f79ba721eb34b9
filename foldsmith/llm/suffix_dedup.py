"""Exact substring deduplication with suffix arrays: remove every occurrence of long repeated byte strings.

A suffix array for the whole corpus does not fit in a single task. The text is therefore sharded so that
identical windows are colocated, and each shard builds its own array. Duplicate windows appear in it as
adjacent suffixes whose longest common prefix (LCP) is at least the window length.

Sharding uses minimizers: the n-gram with the smallest hash among every `MINIMIZER_WINDOW` consecutive
n-grams of `GRAM_LENGTH` bytes. Identical windows have the same minimizers, and the lowest-ranked one is
the shard key. A window with a globally unique minimizer cannot be a duplicate, so it needs no sorting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    TextBuffer,
    sliding_uint64,
    mix64,
    find_nonzero_runs,
    rolling_hashes,
    rolling_min,
    window_fits,
)
from foldsmith.llm.census import Frequency
from foldsmith.llm.documents import text_or_empty
from foldsmith.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from foldsmith.llm.repeats import (
    RepeatFinder,
    rank_anchors,
    group_windows_by_anchor,
    gaps_between,
    total_length,
    with_repeated_spans,
)

GRAM_LENGTH = 24
MINIMIZER_WINDOW = 27
# Number of bytes that determine one minimizer, and therefore the minimum window length.
MINIMIZER_SPAN = GRAM_LENGTH + MINIMIZER_WINDOW - 1
END, SEPARATOR, FIRST_BYTE = 0, 1, 2


def _compute_minimizers(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of positions where a full span starts, and those spans' minimizers as values and run lengths."""
    gram_hashes = (
        rolling_hashes(
            mix64(sliding_uint64(texts.data).copy()), GRAM_LENGTH // 8, stride=8
        )
        | 1
    )
    is_valid_start = window_fits(texts.bounds, MINIMIZER_SPAN)
    min_hashes = rolling_min(gram_hashes, MINIMIZER_WINDOW)
    min_hashes[~is_valid_start] = 0
    run_starts, run_lengths = find_nonzero_runs(min_hashes)
    return is_valid_start, mix64(min_hashes[run_starts]), run_lengths


class _SuffixArrayFinder(RepeatFinder):
    def fingerprints(self, texts: TextBuffer) -> tuple[np.ndarray, bool]:
        _, minimizers, run_lengths = _compute_minimizers(texts)
        # One occurrence is the minimum only while it is in range, so a longer run means the text repeats itself.
        return (
            np.append(
                minimizers,
                minimizers[
                    run_lengths > min(MINIMIZER_WINDOW, self.width - MINIMIZER_SPAN + 1)
                ],
            ),
            True,
        )

    def passages(
        self, texts: TextBuffer, frequency: Frequency, anchor_limit: int
    ) -> tuple[np.ndarray, dict]:
        is_valid_start, minimizers, run_lengths = _compute_minimizers(texts)
        counts = frequency(minimizers)
        ranks = np.zeros(len(is_valid_start), np.int64)
        ranks[is_valid_start] = np.repeat(
            rank_anchors(minimizers, counts, anchor_limit) * (counts > 0), run_lengths
        )
        # A window's minimum rank is 0 if it contains a unique minimizer or extends past the end of its text.
        starts, doc_indices, columns = group_windows_by_anchor(
            rolling_min(ranks, self.width - MINIMIZER_SPAN + 1), texts.bounds
        )
        return doc_indices, columns | {
            "content": texts.slices(
                starts, starts + columns["n_windows"] + self.width - 1
            )
        }

    def originals(self, passages: TextBuffer, copy_counts: np.ndarray) -> np.ndarray:
        symbols = np.insert(
            passages.data.astype(np.int16) + FIRST_BYTE, passages.bounds[1:], SEPARATOR
        )
        symbols[-1] = END
        predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
        is_repeated = lcp >= self.width
        is_repeated[predecessors[is_repeated]] = True
        bounds = passages.bounds + np.arange(len(passages.bounds))
        is_repeated |= np.repeat(copy_counts > 1, np.diff(bounds))
        return ~is_repeated[window_fits(bounds, self.width + 1)]

    def window(self, content: Column, offset: Column) -> Column:
        return F.substring(content, offset + 1, self.width)

    def first_copy_stays(self, copy_count: Column) -> Column:
        return copy_count == 1


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are removed, including the first. Adds these columns to `docs`:

    - `n_bytes` and `n_removed`
    - `spans`: the maximal removed ranges, as zero-based, end-exclusive byte offsets
    - `kept`: the remaining bytes, as binary because a span boundary may split a multibyte character

    Null text counts as zero bytes. Duplicate rows count as separate occurrences, so all their windows
    are removed. See `documents` for other edge cases.
    """
    if window < MINIMIZER_SPAN:
        raise ValueError(f"A window must have at least {MINIMIZER_SPAN} bytes")
    spans, content = F.col("spans"), F.col("kept")
    spans_df = with_repeated_spans(docs, _SuffixArrayFinder(window))
    gaps = gaps_between(spans, F.length(content))
    segments = F.transform(
        gaps,
        lambda gap: F.substring(content, gap["position"], gap["length"]).cast("string"),
    )
    return spans_df.withColumn("kept", text_or_empty().cast("binary")).withColumns(
        {
            "n_bytes": F.length(content).cast("long"),
            "n_removed": total_length(spans),
            "kept": F.array_join(segments, "").cast("binary"),
        }
    )
