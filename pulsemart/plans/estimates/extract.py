"""Approximate analyses of the member profiles in a raw extract, without assigning member IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import PROFILE_COLUMNS
from pulsemart.model.seeds import GYM_QUOTA_CUTS
from pulsemart.operators.conform import approximate_quota_buckets
from pulsemart.plans.load.members import get_valid_profiles
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize


def approx_heavy_profiles(
    spark: SparkSession, source: Source, support: float = 0.005
) -> DataFrame:
    """Return heavy-hitter profiles that make up at least a ``support`` fraction of the extract.

    Such profiles would merge many people into a single member. The first pass uses a fixed number
    of counters to find candidates, with no false negatives. The second pass counts only those
    candidates, so the long tail of rare profiles is never shuffled.
    """
    profiles = (
        open_tables(spark, source)["raw_sessions"].select(*PROFILE_COLUMNS).dropna()
    )
    hashed = profiles.withColumn("fingerprint", F.xxhash64(*PROFILE_COLUMNS))
    (candidate_hashes,) = hashed.freqItems(
        ["fingerprint"], support=0.8 * support
    ).first()
    group_key = F.when(
        F.col("fingerprint").isin(candidate_hashes), F.struct(*PROFILE_COLUMNS)
    )
    # Group non-candidate rows under a null key so that the counts sum to the total.
    counts = hashed.groupBy(group_key.alias("profile")).agg(
        F.count("*").alias("rows_estimate")
    )
    total = counts.agg(F.sum("rows_estimate")).scalar()
    frequent = counts.filter(F.col("rows_estimate") / total >= support).filter(
        "profile IS NOT NULL"
    )
    return frequent.select("profile.*", "rows_estimate")


def approx_gym_quota(spark: SparkSession, source: Source) -> DataFrame:
    """Assign distinct valid profiles to gyms, meeting quotas to within about 0.1% of the total."""
    profiles = materialize(
        get_valid_profiles(open_tables(spark, source)["raw_sessions"])
    )
    return approximate_quota_buckets(
        profiles, PROFILE_COLUMNS, GYM_QUOTA_CUTS, "gym_id"
    )
