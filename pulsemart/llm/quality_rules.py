"""Filter out documents whose text statistics are outliers for their language and source.

Each document is mapped to a feature vector, transformed to be approximately normal. A robust mean
and covariance are estimated per language and source (see ``robust_covariance``), and a document is
rejected if its Mahalanobis distance is improbably large. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.columns import doc_id
from pulsemart.llm.robust_covariance import (
    chi_square_quantile,
    estimate_mcd,
    squared_mahalanobis_distance,
)
from pulsemart.llm.steps import join_materialized, stored, materialize_steps

# Feature name -> (SQL expression, standard deviation floor). The floor matters for low-variance
# features: most texts have no symbols or duplicate lines, and a single one is not an outlier.
# Duplicate lines are scored as -ln(1 - fraction). This is close to the fraction for small values
# but unbounded, so a text of almost only duplicate lines is an outlier on this feature alone.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / n_words)", 0.05),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
    "repeated_lines": ("sqrt(ln(n_lines / (n_lines - n_dup_lines)))", 0.2),
}
_STDDEV_FLOORS = {name: floor for name, (_, floor) in _FEATURES.items()}

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_OUTPUT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-5,
    min_group_size: int = 50,
) -> DataFrame:
    """Evaluate each document's ``text`` against documents with the same ``lang`` and ``source``.

    Returns ``doc_id``, counts from ``text_statistics``, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeat_percent`` of them repeated), ``kept`` and ``distance``.
    Documents that fail the base rules are rejected, have a null distance and are excluded from the
    estimates. The rest are kept unless the tail probability of their distance, assuming normally
    distributed features, is below ``false_positive_rate``.

    A null language or source is treated as a regular grouping value. Groups with fewer than
    ``min_group_size`` documents fall back to their language, then to the whole corpus; if that is
    also too small, only the base rules apply. A null text has no words. Duplicate rows are each
    counted.
    """
    threshold = chi_square_quantile(1 - false_positive_rate, len(_FEATURES))
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {max(min_words, 1)} OR {is_repetitive}"
    group_keys = [_group_key("lang", "source"), _group_key("lang"), _group_key()]

    def flag_outliers(documents: DataFrame) -> DataFrame:
        stats_df = stored(text_statistics(documents)).selectExpr(
            "*", f"{fails_base_rules} AS base_failed"
        )
        features = [
            f"if(base_failed, NULL, {expr}) AS {name}"
            for name, (expr, _) in _FEATURES.items()
        ]
        stats_df = stats_df.selectExpr("*", *features).withColumn(
            "own_group", group_keys[0]
        )
        levels = F.posexplode(F.array(*group_keys)).alias("level", "group")
        vectors_df = stats_df.filter("NOT base_failed").select(
            *_FEATURES, "own_group", levels
        )
        estimates_df = estimate_mcd(vectors_df, _STDDEV_FLOORS, min_rows=min_group_size)

        hierarchy_df = vectors_df.select("own_group", "level", "group").distinct()
        most_specific = F.min_by(F.struct(*estimates_df.columns), "level").alias(
            "estimate"
        )
        selected_df = (
            join_materialized(hierarchy_df, estimates_df, ["group"])
            .groupBy("own_group")
            .agg(most_specific)
        )
        selected_df = stored(selected_df.select("own_group", "estimate.*"))
        joined_df = join_materialized(stats_df, selected_df, ["own_group"], "left")
        return joined_df.withColumn(
            "squared", squared_mahalanobis_distance(_STDDEV_FLOORS)
        ).selectExpr(
            *_OUTPUT_COLUMNS,
            "base_failed",
            f"NOT base_failed AND coalesce(squared <= {threshold}D, true) AS kept",
            "sqrt(abs(squared)) AS distance",
        )

    return materialize_steps(flag_outliers, documents)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and full-text counts, treating null text as empty.

    Words are whitespace-delimited. ``word_chars`` counts their code points, of which ``n_symbols``
    are in ``#*$%&|<>``, ``n_capitals`` are uppercase and ``n_non_letters`` are not letters.
    ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]

    def filter_adjacent_duplicates(sorted_array: str, match_template: str) -> str:
        """Build SQL that selects the array elements matching an adjacent element."""
        conditions = [
            match_template.format(other=f"get({sorted_array}, i {sign} 1)")
            for sign in "-+"
        ]
        return f"filter({sorted_array}, (entry, i) -> {' OR '.join(conditions)})"

    def trigram_sql(start: str) -> str:
        return f"words[{start}], words[{start} + 1], words[{start} + 2]"

    # For speed, trigrams are first sorted as a 32-bit hash packed with their position. Only the few
    # whose hash matches a neighbour's are then sorted and compared as strings.
    column_exprs = {
        "words": f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0)",
        "lines": f"filter(split(text, '\\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}')",
        "hashed": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))""",
        "spelled": f"""sort_array(transform(
            transform(
                {filter_adjacent_duplicates("hashed", "shiftright(entry ^ {other}, 32) = 0")},
                entry -> int(entry & 2147483647)),
            i -> named_struct('run', concat_ws(' ', {trigram_sql("i")}), 'start', i)))""",
        "repeats": f"sort_array({filter_adjacent_duplicates('spelled', 'entry.run = {other}.run')}.start)",
    }
    df = documents.select(doc_id(), *group_cols, text)
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^a-z\x20\x09-\x0D\p{L}\p{M}]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": """aggregate(
            transform(repeats, (start, i) -> least(3, start - get(repeats, i - 1))),
            0, (total, added) -> total + added)""",
    }
    count_cols = [f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()]
    return df.selectExpr("doc_id", "lang", "source", *count_cols)


def _group_key(*columns: str) -> Column:
    """Hash the given columns into a null-safe grouping key."""
    return F.xxhash64(F.lit(len(columns)), *columns, *map(F.isnull, columns))
