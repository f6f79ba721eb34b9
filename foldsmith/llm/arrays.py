"""NumPy views of Arrow text columns, with vectorized word splitting and hashing for use on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class WordOffsets:
    """Start and end offsets of words in `TextBuffer.data`. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts stored in one UTF-8 byte array. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters converted to lowercase."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBuffer(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def words(self, breaks: np.ndarray | None = None) -> WordOffsets:
        """Return word offsets, splitting on ASCII whitespace and before each position in `breaks`."""
        is_word_byte = (self.data != ord(" ")) & (
            self.data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        if breaks is not None:
            continues_word[breaks] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return WordOffsets(
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def word_hashes(self, words: WordOffsets) -> np.ndarray:
        """Compute a 64-bit hash of each word from all of its bytes, read eight at a time."""
        lengths = words.ends - words.starts
        n_lanes = (lengths + 7) >> 3
        lane_offsets = 8 * ragged_range(n_lanes)
        remaining = (np.repeat(lengths, n_lanes) - lane_offsets).astype(np.uint64)
        lanes = sliding_uint64(self.data)[
            np.repeat(words.starts, n_lanes) + lane_offsets
        ] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.cumsum(mix64(mix64(lanes) + remaining * GOLDEN))[
            np.cumsum(n_lanes) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows holding about `n_bytes` of text. Longer texts are not split."""
    chunk_starts = find_run_starts(TextBuffer.of(texts).bounds[:-1] // n_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 starting at each element, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), "<u8", padded, strides=values.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Combine `width` hashes, `stride` apart, starting at each position. Windows are truncated at the end."""
    combined = hashes.copy()
    for step in range(stride, width * stride, stride):
        combined *= GOLDEN
        combined[:-step] += hashes[step:]
    return mix64(combined)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each position. Windows are truncated at the end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.empty_like(values)
        np.minimum(values[:-step], values[step:], out=minima[:-step])
        minima[-step:] = values[-step:]
        values = minima
        current_width = current_width + step
    return values


def window_fits(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of size `width` can start without crossing a boundary."""
    lengths = np.diff(bounds)
    n_windows = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_nonzero_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of equal, nonzero values."""
    starts = find_run_starts(values)
    is_nonzero = values[starts] != 0
    return starts[is_nonzero], np.diff(starts, append=len(values))[is_nonzero]


def ragged_range(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
