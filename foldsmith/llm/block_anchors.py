"""Deduplication of repeated word sequences across a corpus, using fixed-block anchors.

Each text is split into non-overlapping reference blocks of half the window size, so every window contains
at least one full block. Only these blocks are indexed, and the index is probed with the block-length n-gram
at every word position. A duplicate window therefore matches a block of its first occurrence regardless of
alignment. Each match is extended in both directions to the surrounding windows, which are compared word
for word. Matching windows are then merged into maximal repeated spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    TextBuffer,
    WordOffsets,
    ragged_range,
    rolling_hashes,
    rolling_min,
    window_fits,
)
from foldsmith.llm.census import Frequency
from foldsmith.llm.documents import text_or_empty
from foldsmith.llm.repeats import (
    RepeatFinder,
    rank_anchors,
    group_windows_by_anchor,
    gaps_between,
    total_length,
    with_repeated_spans,
)

NO_HIT = np.iinfo(np.int64).max


class _BlockAnchorFinder(RepeatFinder):
    @property
    def block(self) -> int:
        return (self.width + 1) // 2

    def _probes(self, texts: TextBuffer) -> tuple[WordOffsets, np.ndarray]:
        words = texts.words()
        return words, rolling_hashes(texts.word_hashes(words), self.block)

    def fingerprints(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        words, probes = self._probes(texts)
        in_bounds = window_fits(words.bounds, self.block)
        return (
            probes[in_bounds],
            ragged_range(np.diff(words.bounds))[in_bounds] % self.block == 0,
        )

    def passages(
        self, texts: TextBuffer, frequency: Frequency, anchor_limit: int
    ) -> tuple[np.ndarray, dict]:
        words, probes = self._probes(texts)
        counts = frequency(probes)
        hit_ranks = np.where(
            counts > 0, rank_anchors(probes, counts, anchor_limit), NO_HIT
        )
        # Anchor each window on its lowest-ranked hit, so all of its duplicates get the same anchor.
        anchors = rolling_min(hit_ranks, self.width - self.block + 1)
        is_candidate = (anchors != NO_HIT) & window_fits(words.bounds, self.width)
        starts, doc_indices, columns = group_windows_by_anchor(
            anchors * is_candidate, words.bounds
        )
        passages = texts.slices(
            words.starts[starts],
            words.ends[starts + columns["n_windows"] + self.width - 2],
        )
        return doc_indices, columns | {
            "content": [b" ".join(passage.split()) for passage in passages]
        }

    def originals(self, passages: TextBuffer, copies: np.ndarray) -> np.ndarray:
        words = passages.words()
        starts = np.flatnonzero(window_fits(words.bounds, self.width))
        windows = passages.slices(
            words.starts[starts], words.ends[starts + self.width - 1]
        )
        # Dictionary codes are assigned in order of first occurrence.
        codes = (
            pa.array(windows, pa.large_binary()).dictionary_encode().indices.to_numpy()
        )
        return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0

    def window(self, content: Column, offset: Column) -> Column:
        return F.array_join(
            F.slice(F.split(content.cast("string"), " "), offset + 1, self.width), " "
        )

    def first_copy_stays(self, copies: Column) -> Column:
        return F.lit(True)


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a previous
    document or at a lower offset in the same one, based on the original input. Adds these columns to `docs`:

    - `n_words` and `n_removed`
    - `spans`: the maximal removed spans, as zero-based word positions, end exclusive
    - `kept`: the remaining words, each with its trailing whitespace

    Null or blank text has no words, and its `kept` is "". Rows with the same id and text count as one
    document, so neither precedes the other. See `documents` for other edge cases.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    spans, words = F.col("spans"), F.col("kept")
    spans_df = with_repeated_spans(docs, _BlockAnchorFinder(window))
    segments = F.transform(
        gaps_between(spans, F.size(words)),
        lambda gap: F.slice(words, gap["position"], gap["length"]),
    )
    return spans_df.withColumn(
        "kept", F.regexp_extract_all(text_or_empty(), F.lit(r"\S+\s*"), 0)
    ).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_removed": total_length(spans),
            "kept": F.array_join(F.flatten(segments), ""),
        }
    )
