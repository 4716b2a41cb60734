"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased runs of letters, padded with a space on each side. Training sums n-gram counts
over all labelled texts. The log-probability matrix is broadcast, and each batch of texts is scored by multiplying its
sparse n-gram vectors by that matrix.

The posterior alone is overconfident, even for scripts the model has never seen. A text's score is therefore the
posterior of its predicted language times the fraction of its n-grams that are known in at least one language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from topicsieve.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    share,
    slice_batches,
    sanitize_text,
)
from topicsieve.runtime.sizing import collect_small

UNDETERMINED = "und"

# Maximum size of the weight matrix (languages x buckets). Limits how much data is collected and broadcast.
MAX_WEIGHTS = 1 << 24

# An n-gram counts as known if it reaches this relative frequency in at least one language.
_MIN_KNOWN_NGRAM_FREQUENCY = 1e-6

_SPACE = ord(" ")
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()
# Multiplicative hashing constant: the odd integer nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_SLICE_BYTES = 128 * 1024


@dataclass(frozen=True)
class NGramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2^`bits` buckets, plus a sentinel for "no n-gram"."""

    longest: int = 3
    bits: int = 16

    @property
    def width(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return per-character bucket ids for each n-gram length, text offsets, and a mask of texts with letters."""
        code_points, offsets = _normalize_to_code_points(texts)
        n_chars = len(code_points)
        sentinel_bucket = self.width - 1
        code_points = np.append(code_points, np.full(self.longest, _SPACE, np.uint32))
        is_letter = code_points != _SPACE
        buckets = []
        hashes = np.zeros(n_chars, np.uint32)
        is_valid_ngram = is_letter[:n_chars]
        for shift in range(self.longest):
            hashes = (hashes + code_points[shift : shift + n_chars]) * _HASH_MULTIPLIER
            if shift == 1:
                is_valid_ngram = is_valid_ngram | is_letter[1 : n_chars + 1]
            elif shift > 1:
                is_valid_ngram = (
                    is_valid_ngram & is_letter[shift - 1 : shift - 1 + n_chars]
                )
            buckets.append(
                np.where(
                    is_valid_ngram, hashes >> (32 - self.bits), sentinel_bucket
                ).astype(np.intp)
            )
        return buckets, offsets, np.logical_or.reduceat(is_letter, offsets[:-1])


@dataclass(frozen=True)
class LanguageModel:
    ngrams: NGramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_familiar: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its score for each text."""
        buckets, offsets, has_letter = self.ngrams.of(texts)
        log_scores = np.tile(self.log_priors[:, None], len(texts))
        for language_scores, weights in zip(log_scores, self.log_probabilities):
            language_scores += np.add.reduceat(
                sum(weights.take(bucket_ids) for bucket_ids in buckets),
                offsets[:-1],
                dtype=float,
            )
        language_indices = np.where(
            has_letter, log_scores.argmax(axis=0), len(self.languages)
        )
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        n_known = _count_per_text(
            (self.is_familiar.take(bucket_ids) for bucket_ids in buckets), offsets
        )
        n_ngrams = _count_per_text(
            (bucket_ids != self.ngrams.width - 1 for bucket_ids in buckets), offsets
        )
        score = posterior * n_known / np.maximum(n_ngrams, 1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            language_indices
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(score)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    hasher: NGramHasher = NGramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full `text` of every row that has a non-null `lang` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    rows = labelled_docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).filter("lang IS NOT NULL")
    labels = sorted(row.lang for row in collect_small(rows.select("lang").distinct()))
    n_weights = len(labels) * hasher.width
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{len(labels)} languages need more than {MAX_WEIGHTS} weights; use fewer bits"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_weights, np.int64)
        n_texts = np.zeros(len(labels), np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            buckets, offsets, has_letter = hasher.of(batch["text"])
            label_indices = (
                pc.index_in(batch["lang"], pa.array(labels)).to_numpy().astype(np.intp)
            )
            label_offsets = np.repeat(label_indices * hasher.width, np.diff(offsets))
            for bucket_ids in buckets:
                np.add.at(counts, label_offsets + bucket_ids, 1)
            np.add.at(n_texts, label_indices[has_letter], 1)
        # Reuse each language's sentinel bucket to store its text count.
        counts[hasher.width - 1 :: hasher.width] = n_texts
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        rows.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(labels), hasher.width))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    trained_mask = counts[:, -1] > 0
    n_texts, counts = counts[trained_mask, -1], counts[trained_mask, :-1]

    # Skip buckets unseen in every language: they carry no signal, and smoothing them would favour the languages with
    # the least training text.
    observed_buckets = np.flatnonzero(counts.any(axis=0))
    smoothed_counts = counts[:, observed_buckets] + smoothing
    log_probabilities = np.zeros((len(counts), hasher.width), np.float32)
    log_probabilities[:, observed_buckets] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    is_known = np.append(
        (counts >= _MIN_KNOWN_NGRAM_FREQUENCY * counts.sum(axis=1, keepdims=True)).any(
            axis=0
        ),
        False,
    )
    languages = [label for label, is_trained in zip(labels, trained_mask) if is_trained]
    return LanguageModel(
        hasher, languages, np.log(n_texts / n_texts.sum()), log_probabilities, is_known
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), using the full `text` as the only input.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties go
    to the alphabetically first language. Each input row produces one output row, with no shuffle.
    """
    prediction = _build_prediction_column(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`, with columns unchanged.

    A model with no languages cannot score texts, so only texts without letters are dropped in that case.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    return docs.filter(
        _build_prediction_column(docs, model)["score"]
        >= max(min_score, np.finfo(float).tiny.item())
    )


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [broadcast_model.value.predict(batch["text"]) for batch in batches]
        )

    return predict_language(sanitize_text("text"))


def _count_per_text(masks: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        sum(mask.view(np.uint8) for mask in masks), offsets[:-1], dtype=np.int64
    )


def _normalize_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the space-padded texts, lowercased and with non-letters replaced by spaces."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    data, _ = flatten_bytes(padded)
    code_points = np.frombuffer(
        data.translate(_ASCII_NORMALIZATION_TABLE).decode().encode("utf-32-le"), "<u4"
    ).copy()
    non_ascii_indices = np.flatnonzero(code_points >= 0x80)
    unique_code_points, inverse_indices = np.unique(
        code_points[non_ascii_indices], return_inverse=True
    )
    normalized = [
        ord(character.lower()[0]) if character.isalpha() else _SPACE
        for character in map(chr, unique_code_points)
    ]
    code_points[non_ascii_indices] = np.array(normalized, np.uint32)[inverse_indices]
    return code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy())
