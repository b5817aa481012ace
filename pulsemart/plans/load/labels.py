"""Standardization of extract labels that differ from an allowed value only in formatting."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import GENDERS, RAW_SESSIONS_SCHEMA
from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.summaries import create_label_df
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

_STATUS_COLUMNS = {"gender": "gender_status", "workout_type": "type_status"}


def standardize_extract_labels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``raw_sessions`` with the case, whitespace and Unicode form of its labels standardized.

    A gender or workout type is replaced only if it matches exactly one allowed value after
    normalization; there is no fuzzy matching. ``mended_spellings`` lists each replacement with its
    record count. Returns each distinct record with its two labels and their status: 'exact',
    'mended', 'unknown' or 'missing'.
    """
    tables = open_tables(spark, source)
    workout_types = tables["dim_workout_type"]
    records = materialize(tables["raw_sessions"].distinct())
    spelling_key = ["column_name", "spelling"]
    labels = create_label_df(spark, "gender", GENDERS).unionByName(
        workout_types, allowMissingColumns=True
    )
    allowed_labels = (
        labels.unpivot([], list(_STATUS_COLUMNS), *spelling_key).dropna().distinct()
    )

    # Normalize only the distinct spellings rather than every record.
    candidates = (
        allowed_labels.select("*", _normalize_text("spelling"))
        .groupBy("column_name", "folded")
        .agg(F.collect_set("spelling").alias("alike"))
    )
    label_mapping = materialize(
        records.unpivot([], list(_STATUS_COLUMNS), *spelling_key)
        .dropna()
        .groupBy(spelling_key)
        .agg(F.count("*").alias("records"))
        .select("*", _normalize_text("spelling"))
        .join(broadcast_if_small(candidates, workout_types), ["column_name", "folded"])
        .withColumn("exact", F.expr("array_contains(alike, spelling)"))
        .where("exact OR size(alike) = 1")
        .selectExpr(
            *spelling_key, "if(exact, spelling, alike[0]) AS replacement", "records"
        )
    )
    for column, status_column in _STATUS_COLUMNS.items():
        lookup_df = label_mapping.where(F.col("column_name") == column)
        lookup_df = lookup_df.selectExpr(f"spelling AS {column}", "replacement")
        status_sql = f"""CASE WHEN {column} IS NULL THEN 'missing'
                           WHEN replacement IS NULL THEN 'unknown'
                           WHEN replacement = {column} THEN 'exact' ELSE 'mended' END"""
        records = (
            skew_aware_join(
                records, lookup_df, [column], "left", like=tables["raw_sessions"]
            )
            .withColumns(
                {
                    status_column: F.expr(status_sql),
                    column: F.coalesce("replacement", column),
                }
            )
            .drop("replacement")
        )

    release = Release(spark, target)
    standardized = release.replace("standardized_records", records)
    release.replace("raw_sessions", standardized.select(RAW_SESSIONS_SCHEMA.names))
    release.replace("mended_spellings", label_mapping.where("spelling <> replacement"))
    published_df = release.publish()["standardized_records"]
    return published_df.select("row_id", *_STATUS_COLUMNS, *_STATUS_COLUMNS.values())


def _normalize_text(column: str) -> Column:
    """Normalize text to lowercase NFKC form, trimming and collapsing whitespace."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        lowered = (
            unicodedata.normalize("NFKC", text).lower() for text in texts.fillna("")
        )
        # Exclude the four control characters that Python treats as whitespace but Unicode does not.
        return pd.Series(
            [re.sub(r"[^\S\x1c-\x1f]+", " ", text).strip(" ") for text in lowered]
        )

    # Mark the UDF nondeterministic so Spark does not push it below the preceding aggregation.
    return normalize.asNondeterministic()(column).alias("folded")
