"""Load the session fact table from the extract and report remapped and rejected records.

Records are validated and projected before deduplication, so the shuffle carries only the rows and
columns that an output needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.dates import cyclic_date
from pulsemart.functions.exact import exact_sum, rounded_sum
from pulsemart.model.calendar import FIRST_DAY, LAST_DAY
from pulsemart.model.schema import (
    FACT_SESSION,
    MEASURE_RULES,
    PROFILE_COLUMNS,
    RAW_SESSIONS_SCHEMA,
    SESSION_CONTENT_COLUMNS,
)
from pulsemart.model.seeds import QUOTA_GYM_IDS
from pulsemart.model.star import join_bmi_bands, join_catalog, with_type_name
from pulsemart.operators.conform import remap_to_allowed
from pulsemart.operators.constraints import satisfies_rules
from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.ordering import add_row_numbers
from pulsemart.operators.rules import with_not_null_rules
from pulsemart.plans.load.members import (
    VALID_PROFILE_RULES,
    create_members,
    get_valid_profiles,
)
from pulsemart.plans.maintain.target import LOADED_TABLE, reset_feed_tracking
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize

# row_id is only unique within one extract, so the key also includes a content hash.
RECORD_KEY = ["row_id", "record_hash"]


def build_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build ``fact_session`` and ``dim_member`` from the extract and publish them.

    Invalid records are written to ``rejected_records``. Returns the sessions, each with the
    ``row_id`` of its source record.
    """
    release = Release(spark, target)
    load_extract(release, open_tables(spark, source))
    return release.publish()[LOADED_TABLE].select("row_id", *FACT_SESSION.columns)


def load_rejects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the ``row_id`` and first failed check of each extract record the load would reject.

    The full records are written to ``rejected_records``; no sessions are loaded.
    """
    release = Release(spark, target)
    release.replace(
        "rejected_records", get_rejected_records(open_tables(spark, source))
    )
    return release.publish()["rejected_records"].select("row_id", "reason")


def load_remap_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions and calories by gym, source workout type and loaded workout type.

    ``remapped`` flags groups whose type changes because the gym does not offer the source type.
    """
    tables = open_tables(spark, source)
    members = materialize(create_members(get_valid_profiles(tables["raw_sessions"])))
    group_cols = ["gym_id", "source_type", "workout_type_id"]
    remap_totals = (
        resolve_dimension_keys(tables["raw_sessions"], tables, members)
        .filter("reason IS NULL")
        .withColumnRenamed("workout_type", "source_type")
        .select("row_id", *group_cols, "calories")
        .distinct()
        .groupBy(group_cols)
        .agg(F.count("*").alias("sessions"), exact_sum("calories").alias("calories"))
        .withColumn("total_calories", rounded_sum("calories"))
    )
    return with_type_name(remap_totals, tables).selectExpr(
        "gym_id",
        "source_type",
        "workout_type AS loaded_type",
        "source_type <> workout_type AS remapped",
        "sessions",
        "total_calories",
    )


def load_extract(release: Release, tables: Tables) -> None:
    """Write ``dim_member``, ``fact_session``, ``loaded_records`` and ``rejected_records``."""
    extract = tables["raw_sessions"]
    members = release.replace(
        "dim_member", create_members(get_valid_profiles(extract))
    ).read(release.spark)
    valid_df, rejected_df = split_valid_and_rejected(
        resolve_dimension_keys(extract, tables, members)
    )

    def write_sessions() -> None:
        loaded = release.replace(LOADED_TABLE, to_loaded_records(valid_df))
        release.replace("fact_session", loaded.select(FACT_SESSION.columns))

    reset_feed_tracking(release)
    run_concurrently(
        release.spark,
        write_sessions,
        lambda: release.replace("rejected_records", rejected_df),
    )


def split_valid_and_rejected(resolved_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate resolved records in a single pass and split them into valid and rejected."""
    valid_struct = F.struct("row_id", record_hash(), "gym_id", *SESSION_CONTENT_COLUMNS)
    rejected_struct = F.struct(*RAW_SESSIONS_SCHEMA.names, "reason")
    classified = resolved_df.select(
        F.when(F.isnull("reason"), valid_struct).alias("sound"),
        F.when(F.isnotnull("reason"), rejected_struct).alias("reject"),
    )
    deduped = materialize(classified.distinct())
    return tuple(
        deduped.filter(f"{x} IS NOT NULL").select(f"{x}.*") for x in deduped.columns
    )


def to_loaded_records(
    valid_df: DataFrame, max_session_id: int = 0, max_member_id: int = 0
) -> DataFrame:
    """Convert valid records to ``loaded_records`` rows, given the maximum ids before the load."""
    sessions = add_row_numbers(valid_df, ["row_id"], "session_id", max_session_id).rows
    is_new_member = (F.col("member_id") > max_member_id).alias("new_member")
    rows = sessions.select(*RECORD_KEY, "gym_id", is_new_member, *FACT_SESSION.columns)
    # Sort by member so that Parquet page statistics let member lookups skip most pages.
    return rows.sortWithinPartitions("member_id")


def record_hash() -> Column:
    """Return a hash of all columns of an extract record."""
    return F.xxhash64(*RAW_SESSIONS_SCHEMA.names).alias("record_hash")


def conform_records(records: DataFrame, tables: Tables) -> DataFrame:
    """Validate extract records and add their date, workout type and BMI keys, null if unresolved.

    The extract has no dates, so they are assigned round-robin by ``row_id``. ``reason`` names the
    first failed check and is null for valid records.
    """
    joined = records.join(
        broadcast_if_small(tables["dim_workout_type"]), "workout_type", "left"
    )
    joined = join_bmi_bands(joined, tables["dim_bmi_category"], "left")
    joined = join_catalog(joined, tables, "dim_experience", "left")
    reject_conditions = {
        "profile": ~satisfies_rules(VALID_PROFILE_RULES),
        "workout_type": F.isnull("workout_type_id"),
        "band": F.isnull("bmi_category_id"),
        "date": F.isnull("date_key"),
        "experience": F.isnull("label"),
        "measure": ~satisfies_rules(with_not_null_rules(MEASURE_RULES)),
    }
    return (
        joined.withColumn("date_key", cyclic_date("row_id", FIRST_DAY, LAST_DAY))
        .withColumn(
            "reason",
            F.coalesce(
                *(F.when(cond, reason) for reason, cond in reject_conditions.items())
            ),
        )
        .select(
            *records.columns, "date_key", "workout_type_id", "bmi_category_id", "reason"
        )
    )


def resolve_dimension_keys(
    records: DataFrame, tables: Tables, members: DataFrame
) -> DataFrame:
    """Conform records and add their member, gym and a workout type that the gym offers.

    Does not deduplicate. ``members`` must have one row per profile. If the gym offers no workout
    types, an otherwise valid record gets the ``reason`` 'offer'.
    """
    with_members = skew_aware_join(
        conform_records(records, tables), members, PROFILE_COLUMNS, "left", like=records
    )
    offers = tables["bridge_gym_workout"]
    type_col = "workout_type_id"
    remapped = remap_to_allowed(
        with_members, offers, "gym_id", type_col, ordinal="row_id", out=type_col
    )
    return remapped.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull(type_col), "offer"))
    )


def get_rejected_records(tables: Tables) -> DataFrame:
    """Return the distinct records that a full load rejects, with their ``reason``."""
    extract = tables["raw_sessions"]
    records = conform_records(extract, tables)
    rejected_df = rejected(records)
    # Members are only needed in the rare case that some are assigned to a gym with no workout types.
    offers = tables["bridge_gym_workout"].filter(F.col("gym_id").isin(*QUOTA_GYM_IDS))
    if gyms_without_offers := set(QUOTA_GYM_IDS) - {
        offer.gym_id for offer in offers.collect()
    }:
        members = create_members(get_valid_profiles(extract)).filter(
            F.col("gym_id").isin(gyms_without_offers)
        )
        profiles = materialize(members.select(*PROFILE_COLUMNS))
        no_offer_df = skew_aware_join(
            records.filter("reason IS NULL"),
            profiles,
            PROFILE_COLUMNS,
            "left_semi",
            extract,
        )
        rejected_df = rejected_df.unionByName(
            rejected(no_offer_df.withColumn("reason", F.lit("offer")))
        )
    return rejected_df.distinct()


def rejected(records: DataFrame) -> DataFrame:
    """Return the raw columns and ``reason`` of the conformed records that failed validation."""
    return records.filter("reason IS NOT NULL").select(
        *RAW_SESSIONS_SCHEMA.names, "reason"
    )
