"""Data quality checks for unvalidated inputs: the extract, the feed and draft BMI bands.

Checks that persist violations scan their input once, write the invalid rows and summarize those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.values import is_finite
from pulsemart.model.calendar import with_calendar
from pulsemart.model.feed import FEED_RULES
from pulsemart.model.schema import (
    GENDERS,
    MEASURE_RULES,
    PROFILE_RULES,
    RAW_SESSIONS_SCHEMA,
)
from pulsemart.model.star import join_bmi_bands
from pulsemart.operators.constraints import (
    BROKEN_RULES_COL,
    broken_rule_names,
    get_invalid_rows,
    find_key_violations,
    explode_violations,
    violating_value,
)
from pulsemart.operators.joins import densify
from pulsemart.operators.rules import Check, ForeignKey, NotNull, OneOf, Range, Rule
from pulsemart.operators.summaries import create_label_df, stack_aggregates
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables

RANGE_RULES = tuple(
    rule for rule in (*PROFILE_RULES, *MEASURE_RULES) if isinstance(rule, Range)
)

ENUM_RULES = (
    OneOf("gender", GENDERS),
    ForeignKey("workout_type", "dim_workout_type"),
    ForeignKey("experience_id", "dim_experience"),
)

# Maximum allowed difference between the reported BMI and the BMI computed from weight and height.
BMI_TOLERANCE = 0.5


def check_not_null(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count nulls per extract column and write the invalid rows to ``missing_values``."""
    rules = [NotNull(column) for column in RAW_SESSIONS_SCHEMA.names]
    violations = _write_invalid_rows(
        open_tables(spark, source), rules, target, "missing_values"
    )
    aggs_by_column = {
        rule.column: {
            "violations": f"count_if(rule = '{rule.name}')",
            "first_row_id": f"min(if(rule = '{rule.name}', row_id, NULL))",
        }
        for rule in rules
    }
    return stack_aggregates(violations, "column_name", aggs_by_column)


def check_ranges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count too-low, too-high and NaN extract values and write the rows to ``out_of_range``."""
    violations = _write_invalid_rows(
        open_tables(spark, source), RANGE_RULES, target, "out_of_range"
    )
    aggs_by_column = {
        rule.column: {
            "too_low": f"count_if(rule = '{rule.name}' AND {rule.too_low})",
            "too_high": f"count_if(rule = '{rule.name}' AND {rule.too_high})",
            "not_a_number": f"count_if(rule = '{rule.name}' AND isnan({rule.column}))",
        }
        for rule in RANGE_RULES
    }
    summary = stack_aggregates(violations, "column_name", aggs_by_column)
    return summary.withColumn("violations", F.expr("too_low + too_high + not_a_number"))


def check_allowed_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the extract's unknown genders, workout types and experience levels.

    The invalid rows are written to ``unknown_values``.
    """
    violations = _write_invalid_rows(
        open_tables(spark, source), ENUM_RULES, target, "unknown_values"
    )
    return violations.groupBy(
        F.substring_index("rule", ":", 1).alias("column_name"),
        violating_value(ENUM_RULES).alias("bad_value"),
    ).agg(F.count("*").alias("violations"), F.min("row_id").alias("first_row_id"))


def check_row_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find extract records with inconsistent heart rates or a BMI inconsistent with weight/height.

    A rule is skipped if any of its columns is null or non-finite.
    """
    can_check_bmi = is_finite("bmi", "weight_kg", "height_m") & F.expr("height_m > 0")
    computed_bmi = (
        "coalesce(try_divide(weight_kg, height_m * height_m), double('Infinity'))"
    )
    rules = [
        Check("avg_above_max", "avg_bpm <= max_bpm"),
        Check("resting_above_avg", "resting_bpm <= avg_bpm"),
        Check(
            "bmi_mismatch",
            f"NOT measurable OR abs(bmi - {computed_bmi}) <= {BMI_TOLERANCE}",
        ),
    ]
    extract = open_tables(spark, source)["raw_sessions"].withColumn(
        "measurable", can_check_bmi
    )
    return explode_violations(extract, rules).select("row_id", "rule").distinct()


def profile_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Compute completeness, cardinality, range, mean and stddev for each numeric extract column.

    Records are deduplicated first. The statistics cover finite values only.
    """
    columns = [rule.column for rule in RANGE_RULES]
    records = (
        open_tables(spark, source)["raw_sessions"].select("row_id", *columns).distinct()
    )
    profiles = (
        records.selectExpr(*(f"double({column}) AS {column}" for column in columns))
        .unpivot([], columns, "column_name", "given")
        .withColumn("value", F.when(is_finite("given"), F.col("given")))
        .groupBy("column_name")
        .agg(
            F.expr("count(*) - count(given) AS null_rows"),
            F.expr("count(given) - count(value) AS non_finite_rows"),
            F.expr("count(value) AS finite_rows"),
            F.expr("count(DISTINCT value) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_pop(value) AS stddev_value"),
        )
    )
    count_columns = ["null_rows", "non_finite_rows", "finite_rows", "distinct_values"]
    return densify(
        create_label_df(spark, "column_name", columns),
        profiles,
        ["column_name"],
        count_columns,
    )


def audit_feed_rules(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List each invalid feed record with all the fact table rules it violates.

    The records are written to ``feed_violations`` and the counts per rule to ``feed_rule_summary``.
    """
    tables = open_tables(spark, source)
    release = Release(spark, target)
    invalid_rows = get_invalid_rows(
        tables["session_feed"], FEED_RULES, with_calendar(tables)
    ).distinct()
    records = release.replace("feed_violations", invalid_rows).read(spark)
    by_rule = records.select(F.explode(broken_rule_names()).alias("rule")).groupBy(
        "rule"
    )
    release.replace("feed_rule_summary", by_rule.agg(F.count("*").alias("violations")))
    release.publish()
    violation_count = F.size(broken_rule_names()).cast("bigint").alias("violations")
    return records.select("feed_id", "batch_id", violation_count, BROKEN_RULES_COL)


def check_band_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per draft BMI band and band table rule that it violates."""
    drafts = open_tables(spark, source)["draft_bmi_bands"]
    band_key = ["scheme", "bmi_category"]
    duplicate_keys = find_key_violations(drafts, band_key).selectExpr(
        *band_key, "true AS repeated"
    )
    bounds = {
        bound: F.expr(f"nanvl({bound}, NULL)") for bound in ("bmi_min", "bmi_max")
    }
    rules = [
        Check(
            "missing_value",
            "NOT (isnull(bmi_category) OR isnull(bmi_min) OR isnull(bmi_max))",
        ),
        Check("negative_min", "bmi_min >= 0"),
        Check("max_not_above_min", "bmi_max > bmi_min"),
        Check("repeated_name", "repeated IS NULL"),
    ]
    bands = drafts.withColumns(bounds).join(duplicate_keys, band_key, "left")
    return explode_violations(bands, rules).select("draft_id", "scheme", "rule")


def check_band_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """For each draft scheme, count the members matching one band, no band or multiple bands.

    Loading with a scheme would drop the sessions in its gaps and duplicate those in its overlaps.
    """
    tables = open_tables(spark, source)
    members = tables["dim_member"]
    drafts = tables["draft_bmi_bands"]
    match_counts = (
        join_bmi_bands(members.groupBy("bmi").agg(F.count("*").alias("n")), drafts)
        .groupBy("scheme", "bmi", "n")
        .agg(F.count("*").alias("bands"))
        .groupBy("scheme")
        .agg(
            F.expr("sum(if(bands = 1, n, 0)) AS in_one_band"),
            F.expr("sum(if(bands > 1, n, 0)) AS in_overlap"),
        )
    )
    schemes = densify(
        drafts.select("scheme").distinct(),
        match_counts,
        ["scheme"],
        match_counts.columns[1:],
    )
    return schemes.withColumn(
        "in_gap", members.count() - F.expr("in_one_band + in_overlap")
    )


def _write_invalid_rows(
    tables: Tables, rules: Sequence[Rule], target: str | None, table_name: str
) -> DataFrame:
    release = Release(tables.spark, target)
    release.replace(
        table_name, explode_violations(tables["raw_sessions"], rules, tables)
    )
    return release.publish()[table_name]
