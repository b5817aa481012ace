"""Language identification with a linear softmax classifier over hashed subword embeddings.

A text is represented by the mean embedding of its words' byte n-grams. Embeddings and output
weights are trained jointly by stochastic gradient descent. A fifth of the sample is held out to fit
a length-dependent temperature, so that a score estimates the probability that the prediction is
correct. Texts with too low a score are rejected.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.arrays import sizes_to_offsets
from pulsemart.llm.columns import sample_by_hash, utf8_bytes, with_document_struct
from pulsemart.llm.texts import BLOCK_BYTES, Texts, map_blocks, list_array, struct_array

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_SUBWORD_BYTES = 4

# Training data is augmented with excerpts of these lengths in bytes, so that the model also
# handles short texts.
_EXCERPT_LENGTHS = (12, 40, 160)

# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Parameters fitted by ``train_language_model``. Model size is independent of corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_trusted_at: float = 0.0

    def embed(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the mean embedding of a bag of subwords."""
        frequencies = counts.astype(np.float32) / np.float32(max(counts.sum(), 1))
        return frequencies @ self.embeddings.take(buckets, axis=0)

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return per-language probabilities, given each text's mean embedding and subword count."""
        length_discount = n_subwords / np.maximum(n_subwords + self.half_trusted_at, 1)
        return _softmax(
            mean_embeddings
            @ self.weights
            * (length_discount / self.temperature)[:, None]
        )


def train_language_model(
    documents: DataFrame, sample_size: int = 4000, dimensions: int = 16, epochs: int = 4
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using at most ``sample_size`` documents.

    Documents with a null ``lang`` or a null or empty text are excluded, and duplicates count once.
    Executors convert the sample to bags of at most 65,536 subword buckets, and only those are
    collected to the driver. The sample should be large enough to include a dozen or more documents
    in the rarest language.
    """
    labelled = documents.filter(
        F.col("lang").isNotNull() & (F.length(utf8_bytes()) > 0)
    )
    sample = sample_by_hash(labelled, F.struct("doc_id", "text", "lang"), sample_size)
    sample = sample.select(
        F.col("lang").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    examples = (
        sample.withColumn("hash", F.xxhash64("text"))
        .mapInArrow(
            _build_examples,
            "hash long, lang string, buckets array<int>, counts array<int>",
        )
        .toArrow()
    )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    hashes = examples["hash"].to_numpy()
    bags = [
        (buckets.values.to_numpy(), counts.values.to_numpy())
        for buckets, counts in zip(examples["buckets"], examples["counts"], strict=True)
    ]
    order = np.lexsort((labels, hashes))
    is_holdout = np.unique(hashes, return_inverse=True)[1][order] % 5 == 4

    rng = np.random.default_rng(0)
    model = LanguageModel(
        tuple(languages),
        np.zeros((_NUM_BUCKETS, dimensions), np.float32),
        rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        ),
    )
    train_order = np.concatenate(
        [rng.permutation(order[~is_holdout]) for _ in range(epochs)]
    )
    for idx, learning_rate in zip(
        train_order, np.linspace(1, 0, len(train_order), endpoint=False), strict=True
    ):
        _sgd_step(model, *bags[idx], labels[idx], float(learning_rate))
    return _calibrate(
        model, [bags[i] for i in order[is_holdout]], labels[order[is_holdout]]
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``rejected`` and the input row as ``document``.

    Predictions use the full ``text`` and no other column. The score is the calibrated probability
    of the predicted language, with ties broken by language name. A document is rejected if its
    score is below ``min_score``. Null texts, texts without letters, and all texts if the model is
    empty, get ``und`` with score 0 and are rejected. Duplicate rows get the same result.
    """
    language_names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(texts: Texts) -> pa.StructArray:
        has_letter = regex.compile(r"\p{L}").search
        valid_idx = [i for i, text in enumerate(texts.to_strings()) if has_letter(text)]
        predicted = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if valid_idx and model.languages:
            normalized = texts.translated(_NORMALIZATION_TABLE)
            bags = [
                _bag_of_subwords(
                    normalized.data[normalized.offsets[i] : normalized.offsets[i + 1]]
                )
                for i in valid_idx
            ]
            probabilities = model.probabilities(*_embed_bags(model, bags))
            predicted[valid_idx], score[valid_idx] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        rejected = (score < min_score) | (predicted == len(model.languages))
        return struct_array(
            lang_pred=language_names.take(predicted), score=score, rejected=rejected
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def language_udf(column: pa.Array) -> pa.Array:
        return map_blocks(predict, column)

    return with_document_struct(documents, language_udf(utf8_bytes()))


def _bag_of_subwords(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a normalized text's subwords and the count for each bucket.

    A subword is an n-gram of two to four bytes from a word padded with a space on each side.
    """
    space = np.full(1, ord(" "), np.uint8)
    padded = np.concatenate([space, folded, space])
    counts = None
    for start in range(0, len(padded), BLOCK_BYTES):
        block = padded[start : start + BLOCK_BYTES + _MAX_SUBWORD_BYTES - 1]
        is_letter = block != ord(" ")
        packed = block[:-1].astype(np.uint32) << 8 | block[1:]
        in_word = is_letter[:-1] | is_letter[1:]
        ngrams = []
        for size in range(2, _MAX_SUBWORD_BYTES + 1):
            ngrams.append(packed[:BLOCK_BYTES][in_word[:BLOCK_BYTES]])
            packed = packed[:-1] << 8 | block[size:]
            in_word = in_word[:-1] & is_letter[size - 1 : -1]
        hashed = np.concatenate(ngrams) * 0x9E3779B1 >> 32 - _BUCKET_BITS
        block_counts = np.bincount(hashed, minlength=_NUM_BUCKETS)
        counts = block_counts if counts is None else counts + block_counts
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets]


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        normalized = Texts.of(batch["text"]).translated(_NORMALIZATION_TABLE)
        bags = []
        for row_idx, seed in enumerate(batch["hash"].to_numpy().view(np.uint64)):
            text = normalized.data[
                normalized.offsets[row_idx] : normalized.offsets[row_idx + 1]
            ]
            max_starts = np.maximum(len(text) - np.array(_EXCERPT_LENGTHS), 0)
            starts = np.random.default_rng(seed).integers(0, max_starts + 1)
            bags += map(
                _bag_of_subwords,
                [text, *(text[i : i + n] for i, n in zip(starts, _EXCERPT_LENGTHS))],
            )
        offsets = sizes_to_offsets([len(buckets) for buckets, _ in bags])
        examples = batch.select(["hash", "lang"]).take(
            np.arange(len(bags)) // (1 + len(_EXCERPT_LENGTHS))
        )
        for name, arrays in zip(("buckets", "counts"), zip(*bags)):
            values = np.concatenate(arrays).astype(np.int32)
            examples = examples.append_column(name, list_array(values, offsets))
        yield examples.filter(np.diff(offsets) > 0)


def _sgd_step(
    model: LanguageModel,
    buckets: np.ndarray,
    counts: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update the model in place with one gradient step on an example's cross-entropy loss."""
    frequencies = (counts / counts.sum()).astype(np.float32)
    embeddings = model.embeddings.take(buckets, axis=0)
    mean_embedding = frequencies @ embeddings
    error = _softmax(mean_embedding @ model.weights)
    error[label] -= 1
    # Averaging spreads the gradient over many subwords, so embeddings use a higher learning rate.
    model.embeddings[buckets] = embeddings - np.outer(
        frequencies, 40 * learning_rate * (model.weights @ error)
    )
    model.weights[:] -= np.outer(mean_embedding, 0.02 * learning_rate * error)


def _calibrate(
    model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> LanguageModel:
    """Return the model with the temperature and length discount that minimize held-out log loss."""
    if not bags:
        return model
    mean_embeddings, n_subwords = _embed_bags(model, bags)

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(mean_embeddings, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-9).mean()

    grid = product(np.geomspace(0.1, 4, 17), (0, 4, 8, 16, 32, 64, 128, 256))
    return min(
        (replace(model, temperature=t, half_trusted_at=n) for t, n in grid),
        key=log_loss,
    )


def _embed_bags(
    model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    mean_embeddings = np.array([model.embed(*bag) for bag in bags], np.float64)
    return mean_embeddings, np.array([counts.sum() for _, counts in bags])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
