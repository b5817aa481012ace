"""Loading of the five catalogs: gyms, workout types, offers, experience levels and BMI bands."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.schema import CATALOG_SPECS
from pulsemart.model.seeds import build_seed_catalogs
from pulsemart.model.star import get_offered_pairs, join_bmi_bands, with_type_name
from pulsemart.operators.constraints import ConstraintError, enforce_constraints
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables


def load_catalogs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    merge_repeated_offers: bool = False,
) -> DataFrame:
    """Validate and write the five catalogs, and return the id and name of each stored row.

    A constraint violation raises ``ConstraintError`` before anything is written. That includes
    duplicate offers, unless ``merge_repeated_offers`` is set to deduplicate them.
    Offers are returned with their gym id and workout type name.
    """
    release = Release(spark, target)
    write_catalogs(release, open_tables(spark, source), merge_repeated_offers)
    published = release.publish()

    def build_listing(
        table: str, df: DataFrame, id_column: str, name_column: str, *extra_columns: str
    ) -> DataFrame:
        common_exprs = (
            f"'{table}' AS table_name",
            f"{id_column} AS id",
            f"{name_column} AS name",
        )
        return df.selectExpr(*common_exprs, *extra_columns)

    offers = with_type_name(published["bridge_gym_workout"], published)
    bands = published["dim_bmi_category"]
    listings = [
        build_listing("dim_gym", published["dim_gym"], "gym_id", "gym_name"),
        build_listing(
            "dim_workout_type",
            published["dim_workout_type"],
            "workout_type_id",
            "workout_type",
        ),
        build_listing("bridge_gym_workout", offers, "gym_id", "workout_type"),
        build_listing(
            "dim_experience", published["dim_experience"], "experience_id", "label"
        ),
        build_listing(
            "dim_bmi_category",
            bands,
            "bmi_category_id",
            "bmi_category",
            "bmi_min",
            "bmi_max",
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), listings)


def seed_catalogs(spark: SparkSession, target: str | None = None) -> Tables:
    """Publish the seed catalogs, for a gym chain that has none of its own yet."""
    release = Release(spark, target)
    write_catalogs(release, build_seed_catalogs(spark))
    return release.publish()


def write_catalogs(
    release: Release,
    tables: Mapping[str, DataFrame],
    merge_repeated_offers: bool = False,
) -> None:
    """Write the five catalogs to a release, provided they all satisfy their constraints."""
    catalogs = {spec.name: tables[spec.name] for spec in CATALOG_SPECS}
    if merge_repeated_offers:
        catalogs["bridge_gym_workout"] = get_offered_pairs(tables)
    run_concurrently(
        release.spark,
        lambda: enforce_constraints(CATALOG_SPECS, catalogs),
        lambda: _enforce_disjoint_bands(catalogs["dim_bmi_category"]),
    )
    write_tasks = [
        partial(release.replace, spec.name, catalogs[spec.name])
        for spec in CATALOG_SPECS
    ]
    run_concurrently(release.spark, *write_tasks)


def _enforce_disjoint_bands(bands: DataFrame) -> None:
    """Raise ``ConstraintError`` if BMI bands overlap, as the load would then duplicate records."""
    lower_bounds = bands.selectExpr("bmi_category_id AS starting_id", "bmi_min AS bmi")
    if (
        overlap_count := join_bmi_bands(lower_bounds, bands)
        .filter("starting_id <> bmi_category_id")
        .count()
    ):
        raise ConstraintError({("dim_bmi_category", "bmi_min:overlap"): overlap_count})
