"""Pipeline that converts raw documents into token ids for language model training.

Run it as ``python corpus_pipeline.py SOURCE TARGET``, where the source directory contains
``documents`` and ``benchmark``. Each stage is materialized as Parquet in ``spark.checkpoint.dir``
before the next reads it. All stages but the last preserve the columns of ``documents``, regardless
of their names.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. Rows with a null id are processed normally, except that substring deduplication neither
modifies them nor matches other rows against them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.bpe import encode_documents
from pulsemart.llm.decontamination import find_contamination
from pulsemart.llm.jaccard_join import remove_near_duplicates
from pulsemart.llm.language_id import identify_languages, train_language_model
from pulsemart.llm.queries import read_table, tokenizer_file
from pulsemart.llm.steps import stored
from pulsemart.llm.substring_dedup import deduplicate_text
from pulsemart.session import get_session
from pulsemart.sources.workspace import temporary_intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents and drop those it cannot classify.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are classified but
    excluded from training; if every ``lang`` is null, no language is known and all rows are
    dropped. Duplicate rows get the same result.
    """
    predictions_df = identify_languages(docs, train_language_model(docs))
    return predictions_df.filter(~F.col("rejected")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 80%.

    The document with the smallest id in each cluster is kept, and duplicate rows are kept once.
    Texts with no words are always kept.
    """
    return remove_near_duplicates(docs, shingle_words=5, min_percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in an earlier document.

    Documents left empty by the removal are dropped. Rows with the same id are not deduplicated
    against each other. A null text is kept as an empty string.
    """
    deduplicated_df = deduplicate_text(docs, min_bytes=50)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination_df.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as token ids and add a SHA-256 digest of the decoded bytes.

    Returns one row per input row. A null or empty text has no tokens.
    """
    encoded_df = encode_documents(
        docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("source", help="the folder that holds the tables")
    parser.add_argument("target", help="a new folder for the result")
    options = parser.parse_args()
    session = get_session()
    with temporary_intermediates(session):
        run(session, options.source).write.parquet(options.target)
