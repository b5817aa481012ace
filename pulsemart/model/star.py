"""Star schema joins from sessions to members, catalog tables and BMI bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pulsemart.operators.joins import range_join, broadcast_if_small, skew_aware_join
from pulsemart.sources.tables import Tables

OFFER_KEY = ["gym_id", "workout_type_id"]

_TYPICAL_BMI_RANGE = (0, 100)


def join_member(
    sessions: DataFrame,
    tables: Tables,
    columns: Sequence[str] = ("gym_id",),
    how: str = "inner",
) -> DataFrame:
    """Add member columns to session rows, which may be heavily skewed on ``member_id``.

    Rows that are already aggregated by member are not skewed and need only a plain join.
    """
    members = tables["dim_member"].select("member_id", *columns)
    return skew_aware_join(sessions, members, ["member_id"], how)


def get_member_gyms(tables: Tables) -> DataFrame:
    """Return the mapping from ``member_id`` to ``gym_id``."""
    return tables["dim_member"].select("member_id", "gym_id")


def join_catalog(
    df: DataFrame, tables: Tables, catalog_name: str, how: str = "inner"
) -> DataFrame:
    """Join a catalog table, using its first column (the id) as the join key."""
    catalog_df = tables[catalog_name]
    return df.join(broadcast_if_small(catalog_df), catalog_df.columns[0], how)


def with_type_name(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``workout_type``. By default, rows whose type is not in the catalog are dropped."""
    return join_catalog(df, tables, "dim_workout_type", how)


def filter_known_types(df: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows whose ``workout_type_id`` is in the catalog."""
    return join_catalog(df, tables, "dim_workout_type", "left_semi")


def get_offered_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct (gym, workout type) pairs, as an ingested bridge table may have duplicates."""
    return tables["bridge_gym_workout"].distinct()


def filter_not_offered(df: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows whose ``gym_id`` does not offer their ``workout_type_id``."""
    return df.join(
        broadcast_if_small(tables["bridge_gym_workout"]), OFFER_KEY, "left_anti"
    )


def join_bmi_bands(df: DataFrame, bands: DataFrame, how: str = "inner") -> DataFrame:
    """Range-join each row to every band that contains its ``bmi``."""
    return range_join(df, bands, "bmi", ("bmi_min", "bmi_max"), _TYPICAL_BMI_RANGE, how)
