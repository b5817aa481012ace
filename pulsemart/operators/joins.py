"""Join helpers with size-checked broadcasts and data skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum on-disk size for broadcasting a fixed-size table, such as a catalog.
SMALL_TABLE_BYTES = 8 * 1024 * 1024

# Highly compressed files understate in-memory size, so a growing table's row count is also
# checked before it is broadcast, unless the table is tiny.
MAX_BROADCAST_ROWS = 8_000_000
_SKIP_COUNT_BYTES = 256 * 1024

# Maximum on-disk partition size for a shuffled hash join. A partition is roughly twenty times
# larger in memory, and a hash join cannot spill.
_HASH_JOIN_PARTITION_BYTES = 4 * 1024 * 1024

# Target on-disk size of the sample used to detect hot keys, clamped to 0.01%-1% of the rows.
_SAMPLE_BYTES = 64 * 1024 * 1024
_MAX_HOT_KEYS = 1000
_HOT_KEY_MIN_SAMPLED = 8

# Maximum number of ranges in a pushed-down id filter.
_NUM_ID_RANGES = 16

_FINGERPRINT_COL = "_fingerprint"
_SALT_COL = "_salt"
_CELL_COL = "_cell"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold`` and the row limit."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes > _broadcast_threshold(df.sparkSession):
        return False
    return size_bytes <= _SKIP_COUNT_BYTES or df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a fixed-size table, unless it exceeds ``SMALL_TABLE_BYTES``.

    Spark cannot estimate the size of an aggregate. If ``df`` has only a few rows per row of another
    table, pass that table as ``bounded_by`` to use its size instead.
    """
    size_bytes = estimate_size_bytes(df if bounded_by is None else bounded_by)
    return df.hint("broadcast") if size_bytes <= SMALL_TABLE_BYTES else df


def with_join_hint(df: DataFrame) -> DataFrame:
    """Choose a join strategy for a table that grows with the data and has few rows per key.

    Use a broadcast join if the table fits, or a shuffled hash join if its partitions are small,
    which avoids sorting the larger side. Otherwise fall back to a sort-merge join, which can spill.
    """
    if fits_broadcast(df):
        return df.hint("broadcast")
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= _broadcast_threshold(spark):
        # Too many rows to broadcast, but Spark would auto-broadcast based on the small file size.
        return df.hint("merge")
    fits_hash_join = size_bytes <= _HASH_JOIN_PARTITION_BYTES * get_shuffle_partitions(
        spark
    )
    return df.hint("shuffle_hash") if fits_hash_join else df


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that grows with the data.

    If the lookup table is too large to broadcast, hot keys that would overload a shuffle partition
    are detected by sampling. Their rows are salted across all partitions, and the few matching
    lookup rows are replicated for each salt. Sampling only affects partition balance; the result
    is the same as a regular join.

    If ``df`` is expensive to compute, pass a DataFrame with a similar key distribution as ``like``
    to sample it instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops left rows, so it cannot be a {how} join"
        )
    if fits_broadcast(lookup_df):
        return df.join(lookup_df.hint("broadcast"), list(join_keys), how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in join_keys))
    left_extra_keys, right_extra_keys = {}, {}
    if [dtypes[key] for key in join_keys] != ["bigint"]:
        # A leading hash column lets the sort resolve most comparisons without reading a wide key.
        left_extra_keys[_FINGERPRINT_COL] = right_extra_keys[_FINGERPRINT_COL] = (
            key_hash
        )
    if hot_hashes := _find_skewed_values(
        df if like is None else like, key_hash, share=0.5 / num_partitions
    ):
        max_salt = F.when(key_hash.isin(hot_hashes), num_partitions - 1).otherwise(0)
        # Unlike a random salt, the input partition id is deterministic across task retries.
        left_extra_keys[_SALT_COL] = F.spark_partition_id() % (max_salt + 1)
        right_extra_keys[_SALT_COL] = F.explode(F.sequence(F.lit(0), max_salt))
    right_df = with_join_hint(lookup_df.withColumns(right_extra_keys))
    join_cols = [
        key
        for key in (_FINGERPRINT_COL, *join_keys, _SALT_COL)
        if key in right_df.columns
    ]
    return (
        df.withColumns(left_extra_keys)
        .join(right_df, join_cols, how)
        .drop(_FINGERPRINT_COL, _SALT_COL)
    )


def build_id_range_filter(ids_df: DataFrame) -> Column:
    """Build a filter matching all ids in a single bigint column, with few false positives.

    The filter is a small set of range predicates which, unlike a join, are pushed down to the
    Parquet scan. If the table is sorted by id, only row groups near the requested ids are read.
    """
    (id_col,) = ids_df.columns
    magnitude = F.expr(
        f"sign({id_col}) * floor(8 * log2(abs(double({id_col})) + 1)) AS magnitude"
    )
    bucket_bounds = (
        ids_df.dropna().groupBy(magnitude).agg(F.min(id_col), F.max(id_col)).collect()
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds)
    while len(ranges) > _NUM_ID_RANGES:
        i = min(range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1])
        ranges[i : i + 2] = [(ranges[i][0], ranges[i + 1][1])]
    predicates = [
        f"({id_col} >= {low}L AND {id_col} <= {high}L)" for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def range_join(
    df: DataFrame,
    intervals_df: DataFrame,
    value_col: str,
    bound_cols: tuple[str, str],
    usual_range: tuple[float, float],
    how: str = "inner",
    num_bins: int = 128,
) -> DataFrame:
    """Join each row to intervals where ``lower <= value < upper``; a null upper bound is unbounded.

    A value in a gap has no match, and overlapping intervals each match once. A null or NaN value,
    a null lower bound and a NaN bound never match.

    To avoid a nested loop join, ``usual_range`` is split into equal-width bins and the bin is used
    as an equi-join key. Values outside that range fall into the underflow and overflow bins.
    """
    lower, upper = bound_cols
    start, end = usual_range

    def bin_sql(column: str) -> str:
        return f"width_bucket({column}, {start}, {end}, {num_bins})"

    covered_bins = F.expr(
        f"explode(sequence({bin_sql(lower)}, coalesce({bin_sql(upper)}, {num_bins + 1})))"
    )
    valid_intervals_df = intervals_df.filter(
        f"NOT isnan({lower}) AND NOT isnan({upper}) AND ({upper} IS NULL OR {lower} < {upper})"
    )
    join_condition = F.expr(
        f"{bin_sql(value_col)} = {_CELL_COL} AND {lower} <= {value_col} AND ({upper} IS NULL OR {value_col} < {upper})"
    )
    binned_df = valid_intervals_df.withColumn(_CELL_COL, covered_bins)
    if estimate_size_bytes(intervals_df) * num_bins <= SMALL_TABLE_BYTES:
        binned_df = binned_df.hint("broadcast")
    return df.join(binned_df, join_condition, how).drop(_CELL_COL)


def densify(
    spine_df: DataFrame,
    activity_df: DataFrame,
    join_keys: Sequence[str],
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per spine row. Unmatched rows get 0 in ``zero_fill_cols``, null elsewhere."""
    return spine_df.join(activity_df, list(join_keys), "left").fillna(
        0, list(zero_fill_cols)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _find_skewed_values(df: DataFrame, value_expr: Column, share: float) -> list[int]:
    """Return the values of a non-null expression that make up at least ``share`` of a sample."""
    fraction = min(max(_SAMPLE_BYTES / (estimate_size_bytes(df) + 1), 0.0001), 0.01)
    sample_df = df.select(value_expr.alias("value")).sample(fraction, seed=0)
    counts_df = (
        sample_df.rollup("value")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("value"))
    )
    top_counts = counts_df.take(_MAX_HOT_KEYS + 1)
    if not top_counts:
        return []
    (_, sample_size), *most_frequent = top_counts
    return [
        value
        for value, n in most_frequent
        if n >= max(share * sample_size, _HOT_KEY_MIN_SAMPLED)
    ]
