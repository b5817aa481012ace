"""Document quality scoring from full-text statistics, using an additive model with interactions.

The model is a few dozen lookup tables (see ``additive_model``), so each feature's contribution to
a score can be inspected directly, and scoring is a sum of vectorised lookups.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.additive_model import AdditiveModel, fit_additive_model
from pulsemart.llm.arrays import distinct, list_sums, parent_indices
from pulsemart.llm.columns import (
    sample_by_hash,
    doc_id,
    utf8_bytes,
    with_document_struct,
)
from pulsemart.llm.texts import Texts, Words, map_blocks, list_array, struct_array

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&<>@^~=+_\\",
    "separator": b"|\t",
    "bracket": b"()[]{}\"'`/-",
    "line_end": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "log_words",
    "log_word_bytes",
    "log_words_per_line",
    "short_word_share",
    "long_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on at most ``sample_size`` documents.

    Labels that are null or match no document are dropped, and multiple labels for one id are
    averaged. Documents are deduplicated by id. Only the sampled ids and labels are broadcast, and
    only the sample's feature vectors are collected. With no labels, the model always predicts 0.5.
    """
    label = F.col("quality").cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.between(0, 1))
    mean_labels = valid_labels.groupBy(doc_id()).agg(F.avg(label).alias("label"))
    matched_labels = mean_labels.join(
        documents.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sample = sample_by_hash(matched_labels, F.col("doc_id"), sample_size)

    def build_feature_lists(texts: Texts) -> pa.ListArray:
        return list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    @F.arrow_udf("array<double>")
    def features_udf(column: pa.Array) -> pa.Array:
        return map_blocks(build_feature_lists, column)

    examples = (
        documents.select(doc_id(), "text")
        .join(sample.hint("broadcast"), "doc_id")
        .select("doc_id", "label", features_udf(utf8_bytes()).alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix), examples["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and the input row as ``document``.

    The score depends only on the full ``text``, so identical texts get identical scores. A null
    text is scored as an empty string, whose features are all 0.
    """

    def score_batch(texts: Texts) -> pa.StructArray:
        return struct_array(score=model.probabilities(extract_text_features(texts)))

    @F.arrow_udf("score double")
    def quality_udf(column: pa.Array) -> pa.Array:
        return map_blocks(score_batch, column)

    return with_document_struct(documents, quality_udf(utf8_bytes()))


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    words = Words.of(texts.lowered())
    lines = Words.of(texts, b"\n")
    per_word = 1 / np.maximum(words.counts, 1)
    per_line = 1 / np.maximum(lines.counts, 1)

    histogram_bins = parent_indices(texts.sizes).astype(np.intp) << 8 | texts.data
    byte_counts = np.bincount(histogram_bins, minlength=256 * len(texts)).reshape(
        -1, 256
    )
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining() > 1
    )
    return np.column_stack(
        [
            *(
                byte_counts[:, list(byte_class)].sum(axis=1)
                / np.maximum(texts.sizes, 1)
                for byte_class in _BYTE_CLASSES.values()
            ),
            np.log1p(words.counts),
            np.log1p(list_sums(words.sizes, words.offsets) * per_word),
            np.log1p(words.counts * per_line),
            list_sums(words.sizes <= 3, words.offsets) * per_word,
            list_sums(words.sizes > 20, words.offsets) * per_word,
            list_sums(equals_next_word, words.offsets) * per_word,
            _count_distinct(words.hashes, words.counts) * per_word,
            _count_distinct(words.shingles(3), words.counts) * per_word,
            _count_distinct(lines.hashes, lines.counts) * per_line,
        ]
    )


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the distinct hashes in each text, comparing only their upper 40 bits."""
    keys = distinct(parent_indices(counts).astype(np.uint64) << 40 | hashes >> 24)
    return np.bincount((keys >> 40).astype(np.intp), minlength=len(counts))
