"""Encode text as token ids on the executors, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldsmith.batches import from_ragged, to_ragged
from foldsmith.llm.arrays import TextBuffer

MAX_CACHED_WORDS = 2_000_000
WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is broadcast to the executors.

    Python workers retain broadcast values between tasks, so `state` also caches the loaded tokenizer
    and previously encoded words. Losing either cache affects only performance.
    """

    state: Broadcast
    word_by_word: bool

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, word_by_word: bool = False
    ) -> Encoder:
        """Load a tokenizer from a local file, with special tokens, padding and truncation disabled.

        `word_by_word` encodes each distinct word once, which is about ten times faster. It produces the same
        ids if the tokenizer discards whitespace and never merges a letter with a following comma or period.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(
            spark.sparkContext.broadcast({"definition": tokenizer.to_str()}),
            word_by_word,
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets that delimit each text."""
        state = self.state.value
        texts = TextBuffer.of(column)
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        if self.word_by_word:
            return _encode_by_word(texts, state)
        decoded_texts = (
            text.decode(errors="replace")
            for text in texts.slices(texts.bounds[:-1], texts.bounds[1:])
        )
        token_ids = [
            state["tokenizer"].encode(text, add_special_tokens=False).ids
            for text in decoded_texts
        ]
        return to_ragged(pa.array(token_ids, pa.list_(pa.uint32())))


def _encode_by_word(texts: TextBuffer, state: dict) -> tuple[np.ndarray, np.ndarray]:
    punct_positions = np.flatnonzero(
        (texts.data == ord(".")) | (texts.data == ord(","))
    )
    words = texts.words(
        breaks=punct_positions[
            (texts.data[punct_positions - 1] | 0x20) - np.uint8(ord("a")) < 26
        ]
    )
    offsets_buffer = pa.py_buffer(
        np.append(np.column_stack([words.starts, words.ends]), len(texts.data))
    )
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(),
        2 * len(words.starts),
        [None, offsets_buffer, pa.py_buffer(texts.data)],
    )
    dict_encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    token_ids, offsets = to_ragged(_encode_words_cached(dict_encoded.dictionary, state))
    codes = dict_encoded.indices.to_numpy()
    lengths = np.diff(offsets)[codes]
    bounds = np.append(0, np.cumsum(lengths))
    return (
        token_ids[
            np.repeat(offsets[codes] - bounds[:-1], lengths) + np.arange(bounds[-1])
        ],
        bounds[words.bounds],
    )


def _encode_words_cached(words: pa.Array, state: dict) -> pa.Array:
    """Return token ids for an array of distinct words, calling the tokenizer only for cache misses."""
    if "words" not in state or len(state["words"]) > MAX_CACHED_WORDS:
        state.update(words=words[:0], ids=pa.array([], pa.list_(pa.uint32())))
    word_indices = pc.index_in(state["words"], value_set=words)
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        word_indices.is_valid()
    ).to_numpy()
    new_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(state["words"]) + np.arange(len(new_words))
    new_ids = _encode_words(
        state["tokenizer"],
        [word.decode(errors="replace") for word in new_words.to_pylist()],
    )
    state.update(
        words=pa.concat_arrays([state["words"], new_words]),
        ids=pa.concat_arrays([state["ids"], new_ids]),
    )
    return state["ids"].take(cache_indices)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    token_ids, lengths = [], [np.zeros(0, np.int64)]
    for batch in batched(words, WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(encoding.ids)
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return from_ragged(
        np.fromiter(chain.from_iterable(token_ids), np.uint32), np.concatenate(lengths)
    )
