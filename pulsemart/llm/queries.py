"""Jobs that run the operators on a directory of tables with production settings.

Each job returns one row per document or page. Large outputs such as token ids are reported as
SHA-256 digests, which are enough to compare two runs; call the operators for the full outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.bpe import encode_documents
from pulsemart.llm.decontamination import find_contamination
from pulsemart.llm.html_extraction import extract_main_text
from pulsemart.llm.jaccard_join import find_near_duplicate_groups
from pulsemart.llm.language_id import identify_languages, train_language_model
from pulsemart.llm.lm_scoring import score_corpus
from pulsemart.llm.quality_classifier import score_quality, train_quality_model
from pulsemart.llm.quality_rules import apply_quality_rules
from pulsemart.llm.substring_dedup import remove_duplicate_substrings
from pulsemart.llm.token_counts import count_tokens

CONTEXT_TOKENS = 1024
GOOD_QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    documents = read_table(spark, source, "documents")
    groups_df = find_near_duplicate_groups(documents, shingle_words=3, min_percent=90)
    return groups_df.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts_df = extract_main_text(read_table(spark, source, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    documents = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    model = train_language_model(documents.filter(~held_out))
    predictions_df = identify_languages(documents, model)
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "rejected")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on six of seven folds."""
    held_out = _in_fold(2, of=7)
    scores_df = score_corpus(
        read_table(spark, source, "documents"), learn_from=~held_out
    )
    return scores_df.select("doc_id", held_out, *scores_df.columns[1:])


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return encode_documents(
        read_table(spark, source, "documents"), ranks_path, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    tables = [read_table(spark, source, name) for name in ("documents", "benchmark")]
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of four of five folds."""
    documents = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result."""
    return remove_duplicate_substrings(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    counts_df = count_tokens(read_table(spark, source, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and outlier rules."""
    return apply_quality_rules(read_table(spark, source, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents in the held-out fold. A null id gives null and is also left out of training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )


JOBS = (
    page_texts,
    document_languages,
    quality_verdicts,
    quality_scores,
    language_model_scores,
    similar_documents,
    repeated_substrings,
    benchmark_overlap,
    token_counts,
    bpe_round_trip,
)
