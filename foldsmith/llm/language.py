"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are the character n-grams (n = 1 to 4) of a text's lowercased words, including word boundaries,
hashed into buckets. The model is trained by stochastic gradient descent on a bounded sample,
calibrated on a holdout split of that sample, and applied to every subword of every text.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import (
    from_matrix,
    apply_arrow_udf,
    create_local_dataframe,
    to_matrix,
    configure_arrow_batch_size,
)
from foldsmith.llm.arrays import iter_chunk_slices
from foldsmith.llm.memory import release_memory
from foldsmith.workspace import materialize

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 16
NO_SUBWORD = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_LANGUAGES = 2000
CALIBRATION_STRIDE = 5
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def _hash_subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length and position, and the offsets of the texts."""
    codepoints = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    charset = np.flatnonzero(np.bincount(codepoints))
    lower_map = np.zeros(charset[-1] + 1, np.uint32)
    lower_map[charset] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in map(chr, charset)
    ]
    letters = np.append(
        lower_map.take(codepoints), np.zeros(MAX_SUBWORD_LENGTH, np.uint32)
    )
    n = len(codepoints)
    buckets = np.empty((MAX_SUBWORD_LENGTH, n), np.uint32)
    hashes = np.full(n, HASH_MULTIPLIER)
    is_letter = letters > 0
    is_subword = is_letter[:n]
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : offset + n]
        ) * HASH_MULTIPLIER
        if offset:
            # A subword must contain a letter, and may have word boundaries only at its ends.
            is_subword = (
                is_subword | is_letter[1 : n + 1]
                if offset == 1
                else is_subword & is_letter[offset - 1 :][:n]
            )
        buckets[offset] = np.where(is_subword, hashes >> (32 - BUCKET_BITS), NO_SUBWORD)
    return buckets, np.cumsum([0, *(len(text) + 2 for text in texts)])


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sample_subwords(n_draws: int, texts: pa.Array) -> pa.Array:
    samples = []
    for chunk in iter_chunk_slices(texts):
        buckets, bounds = _hash_subwords(_decode_texts(texts[chunk]))
        for start, stop in pairwise(bounds):
            subwords = buckets[:, start:stop][buckets[:, start:stop] != NO_SUBWORD]
            samples.append(
                np.random.default_rng(zlib.crc32(subwords)).choice(
                    subwords if len(subwords) else [0], n_draws
                )
            )
    return from_matrix(np.array(samples, np.int32).reshape(-1, n_draws))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier that averages per-subword logits. `votes` holds them: the embeddings times the softmax weights.

    Calibration divides the logits by `temperature`, and shrinks those of short texts as if `prior`
    subwords with zero logits were added.
    """

    languages: Sequence[str]
    votes: np.ndarray
    temperature: float = 1.0
    prior: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its subword count (0 if it has no letters), then the summed subword logits."""
        rows = [np.zeros((0, 1 + len(self.languages)))]
        for chunk in iter_chunk_slices(texts):
            decoded = _decode_texts(texts[chunk])
            buckets, bounds = _hash_subwords(decoded)
            counts = np.add.reduceat((buckets != NO_SUBWORD).sum(axis=0), bounds[:-1])
            logits = sum(
                self.votes.take(ngram_buckets, axis=0) for ngram_buckets in buckets
            )
            has_letter = [any(map(str.isalpha, text)) for text in decoded]
            rows.append(
                np.column_stack(
                    [
                        counts * has_letter,
                        np.add.reduceat(logits, bounds[:-1], dtype=np.float64),
                    ]
                )
            )
        return np.concatenate(rows)

    def log_probabilities(self, evidence: np.ndarray) -> np.ndarray:
        return _log_softmax(
            evidence[:, 1:]
            / (np.maximum(evidence[:, :1], 1) + self.prior)
            / self.temperature
        )

    def calibrated(self, evidence: np.ndarray, labels: np.ndarray) -> LanguageModel:
        """Grid search for the maximum-likelihood temperature and prior. Label smoothing limits overconfidence."""
        smoothing = len(self.languages) / (len(labels) + len(self.languages))
        targets = np.eye(len(self.languages))[labels] * (
            1 - smoothing
        ) + smoothing / len(self.languages)
        grid = product(np.geomspace(1 / 16, 16, 33), [0, *np.geomspace(4, 256, 7)])
        models = [
            replace(self, temperature=temperature, prior=prior)
            for temperature, prior in grid
        ]
        return max(
            models,
            key=lambda model: np.sum(targets * model.log_probabilities(evidence)),
        )

    def predict(self, text: Column, min_score: float) -> Column:
        """Return the prediction as a struct column matching `PREDICTION_SCHEMA`."""

        def classify(texts: pa.Array) -> pa.Array:
            evidence = self.evidence(texts)
            release_memory()
            probs = np.exp(self.log_probabilities(evidence))
            labels = np.where(
                evidence[:, 0] > 0,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            scores = np.where(labels == UNDETERMINED, 0.0, probs.max(axis=1))
            fields = {
                "lang_pred": pa.array(labels, pa.string()),
                "score": scores,
                "rejected": scores <= min_score,
            }
            return pa.record_batch(fields).to_struct_array()

        return apply_arrow_udf(classify, PREDICTION_SCHEMA, text)


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains on at most `sample_size` distinct texts, stratified evenly by language.

    Each text is represented by `draws` subwords sampled from its full length, so the sample takes
    `4 * sample_size * draws` bytes regardless of corpus size. Each training step uses only a few of
    those subwords, so the model also learns to classify short texts.
    """

    sample_size: int = 10_000
    draws: int = 512
    dimensions: int = 16
    steps: int = 1500
    texts_per_step: int = 32
    draws_per_step: int = 24
    learning_rate: float = 0.25
    seed: int = 0

    def fit(self, labelled: DataFrame) -> LanguageModel:
        """Train on `text` and `lang`, skipping rows with no label or no letters. If none remain, always predict `und`."""
        configure_arrow_batch_size(labelled.sparkSession)
        sample = self._sample(
            labelled.select("text", "lang").filter(F.isnotnull("lang"))
        )
        holdout_filter = F.pmod(F.hash("text"), F.lit(CALIBRATION_STRIDE)) == 0
        subwords = apply_arrow_udf(
            partial(_sample_subwords, self.draws), "array<int>", "text"
        ).alias("drawn")
        examples = sample.select(
            "ticket", "lang", holdout_filter.alias("held_back"), subwords
        ).toArrow()
        if not len(examples):
            return LanguageModel(
                [UNDETERMINED], np.zeros((NO_SUBWORD + 1, 1), np.float32)
            )
        examples = examples.sort_by([("ticket", "ascending"), ("lang", "ascending")])
        languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
        is_holdout = examples["held_back"].to_numpy()
        # If all of a language's texts fall in the holdout split, use them for training instead.
        train_classes = np.unique(labels[~is_holdout])
        is_train = ~is_holdout | ~np.isin(labels, train_classes)
        subword_logits = self._descend(
            to_matrix(examples["drawn"])[is_train], labels[is_train], len(languages)
        )
        model = LanguageModel(languages.tolist(), subword_logits)
        if is_train.all():
            return model
        evidence = apply_arrow_udf(
            lambda texts: from_matrix(model.evidence(texts)), "array<double>", "text"
        )
        holdout = sample.filter(
            holdout_filter & F.col("lang").isin(languages[train_classes].tolist())
        )
        scored = holdout.select("lang", evidence.alias("evidence")).toArrow()
        return model.calibrated(
            to_matrix(scored["evidence"]),
            np.searchsorted(languages, scored["lang"].to_numpy()),
        )

    def _sample(self, labelled: DataFrame) -> DataFrame:
        counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        fractions = [
            (lang, self.sample_size / len(counts) / n_rows) for lang, n_rows in counts
        ]
        rates = F.broadcast(
            create_local_dataframe(
                labelled.sparkSession, fractions, "lang string, rate double"
            )
        )
        hashed = labelled.withColumn(
            "ticket", F.xxhash64("text", F.lit(self.seed)) / 2.0**64 + 0.5
        )
        selected = hashed.join(rates, "lang").filter(
            (F.col("ticket") < F.col("rate")) & F.col("text").rlike(r"\p{L}")
        )
        sample = materialize(selected.drop("rate").distinct())
        cutoff = (
            sample.select("ticket")
            .orderBy("ticket")
            .limit(self.sample_size)
            .agg(F.max("ticket"))
            .first()[0]
        )
        return sample.filter(F.col("ticket") <= cutoff)

    def _descend(
        self, subwords: np.ndarray, labels: np.ndarray, n_languages: int
    ) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        # Buckets unseen in training stay zero, so text in an unknown script gets logits near zero.
        embeddings = np.zeros((NO_SUBWORD + 1, self.dimensions))
        weights = rng.normal(
            scale=self.dimensions**-0.5, size=(self.dimensions, n_languages)
        )
        for lr in np.linspace(self.learning_rate, 0, self.steps, endpoint=False):
            indices = rng.integers(len(labels), size=self.texts_per_step)
            batch = subwords[
                indices[:, None],
                rng.integers(self.draws, size=(len(indices), self.draws_per_step)),
            ]
            means = embeddings[batch].mean(axis=1)
            logit_grads = np.exp(_log_softmax(means @ weights))
            logit_grads[np.arange(len(indices)), labels[indices]] -= 1
            np.subtract.at(
                embeddings,
                batch,
                (lr / self.draws_per_step * logit_grads @ weights.T)[:, None],
            )
            weights -= lr / len(indices) * means.T @ logit_grads
        return (embeddings @ weights).astype(np.float32)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` (`score <= min_score`).

    The default rejects a prediction unless it is more likely right than wrong. Only `text` is read.
    A text that is null or has no letters gets `und` and 0, and is rejected. See `documents` for edge cases.
    """
    configure_arrow_batch_size(docs.sparkSession)
    prediction = model.predict(F.col("text"), min_score)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving the input schema."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(~model.predict(F.col("text"), min_score)["rejected"])
