"""Column helpers for operators that read a table of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.values import pushdown_barrier


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def with_document_struct(documents_df: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id``, the fields of the ``result`` struct, and the input row as ``document``.

    Nesting the input in a struct lets filter stages avoid a join and prevents column name
    collisions. Spark prunes the struct's columns unless they are used.
    """
    # Without the barrier, predicate pushdown would recompute the result for a filter on it.
    result = pushdown_barrier(result).alias("result")
    result_df = documents_df.select(doc_id(), F.struct("*").alias("document"), result)
    return result_df.select("doc_id", "result.*", "document")


def sample_by_hash(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hash, or all rows if there are fewer.

    The sample is independent of partitioning. Only the hashes are sorted; rows are then selected
    with a filter, so they are not shuffled. Rows that tie at the cutoff are included.
    """
    key_hash = F.xxhash64(key)
    lowest_hashes_df = df.select(key_hash.alias("hash")).orderBy("hash").limit(size)
    return df.filter(key_hash <= F.lit(lowest_hashes_df.agg(F.max("hash")).first()[0]))
