"""DuckDB reference queries that give the expected results of the quality checks in tests."""

from pulsemart.model.schema import RAW_SESSIONS_SCHEMA
from pulsemart.model.sql import (
    BOUNDS,
    EXTRACT,
    MEASURES,
    MEMBER_SESSIONS,
    PARENTS,
    PROFILE,
    in_bounds,
)
from pulsemart.plans.analysis.sql import BANDS_BY_SCHEME

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS violations, min(row_id) AS first_row_id
        FROM raw_sessions WHERE {column} IS NULL"""
    for column in RAW_SESSIONS_SCHEMA.names
)

RANGE_VIOLATIONS = " UNION ALL ".join(f"""SELECT '{column}' AS column_name,
               count(*) FILTER (NOT isnan({column}) AND NOT {column} {lower}) AS too_low,
               count(*) FILTER (NOT isnan({column}) AND NOT {column} {upper}) AS too_high,
               count(*) FILTER (isnan({column})) AS not_a_number,
               too_low + too_high + not_a_number AS violations
        FROM raw_sessions""" for column, (lower, upper) in BOUNDS.items())

UNKNOWN_VALUES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS violations,
               min(row_id) AS first_row_id
        FROM raw_sessions WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}) GROUP BY ALL"""
    for column, allowed in (
        ("gender", "'Male', 'Female'"),
        ("workout_type", "SELECT workout_type FROM dim_workout_type"),
        ("experience_id", "SELECT experience_id FROM dim_experience"),
    )
)

CONTRADICTIONS = """
    SELECT row_id, 'avg_above_max' AS rule FROM raw_sessions WHERE avg_bpm > max_bpm
    UNION SELECT row_id, 'resting_above_avg' FROM raw_sessions WHERE resting_bpm > avg_bpm
    UNION SELECT row_id, 'bmi_mismatch' FROM raw_sessions
          WHERE isfinite(bmi) AND isfinite(weight_kg) AND isfinite(height_m) AND height_m > 0
            AND abs(bmi - weight_kg / (height_m * height_m)) > 0.5"""

EXTRACT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (given IS NULL) AS null_rows,
               count(*) FILTER (NOT isfinite(given)) AS non_finite_rows, count(x) AS finite_rows,
               count(DISTINCT x) AS distinct_values, min(x) AS min_value, max(x) AS max_value,
               avg(x) AS mean_value, stddev_pop(x) AS stddev_value
        FROM (SELECT {column}::DOUBLE AS given, if(isfinite(given), given, NULL) AS x
              FROM {EXTRACT})""" for column in BOUNDS
)

_COLUMN_CHECKS = ", ".join(
    f"CASE WHEN {column} IS NULL THEN '{column}:null' WHEN NOT ({condition}) THEN '{column}:{rule_type}' END"
    for column, rule_type, condition in (
        *(
            (c, "reference", f"{c} IN (SELECT {c} FROM {parent})")
            for c, parent in PARENTS.items()
        ),
        *((c, "range", in_bounds(c)) for c in MEASURES.split(", ")),
    )
)

FEED_VIOLATIONS = f"""
    SELECT feed_id, batch_id, count(*) AS violations,
           string_agg(rule, ', ' ORDER BY rule) AS broken_rules
    FROM (SELECT DISTINCT feed_id, batch_id, unnest([{_COLUMN_CHECKS}]) AS rule FROM session_feed)
    WHERE rule IS NOT NULL GROUP BY ALL"""

BAND_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT draft_id, scheme, '{rule}' AS rule
        FROM (SELECT *, count(bmi_category) OVER (PARTITION BY scheme, bmi_category) AS namesakes
              FROM draft_bmi_bands)
        WHERE {condition}"""
    for rule, condition in (
        (
            "missing_value",
            "bmi_category IS NULL OR ifnull(isnan(bmi_min) OR isnan(bmi_max), true)",
        ),
        ("negative_min", "bmi_min < 0"),
        ("max_not_above_min", "bmi_max <= bmi_min AND NOT isnan(bmi_min)"),
        ("repeated_name", "namesakes > 1"),
    )
)

BAND_COVERAGE = f"""
    SELECT scheme, count(*) FILTER (bands = 1) AS in_one_band,
           count(*) FILTER (bands > 1) AS in_overlap,
           (SELECT count(*) FROM dim_member) - count(member_id) AS in_gap
    FROM (SELECT DISTINCT scheme FROM draft_bmi_bands)
    NATURAL LEFT JOIN (SELECT scheme, member_id, count(*) AS bands
                       FROM ({BANDS_BY_SCHEME}) GROUP BY ALL)
    GROUP BY scheme"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS n,
               coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_keys,
               count(*) FILTER (copies > 1 AND NOT has_null) AS repeated_keys,
               coalesce(sum(copies - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
               null_keys + repeated_keys = 0 AS passed
        FROM (SELECT count(*) AS copies, list_count([{key}]) < len([{key}]) AS has_null
              FROM {table} GROUP BY {key})"""
    for table, key in (
        ("raw_sessions", "row_id"),
        ("session_feed", "feed_id"),
        ("fact_session", "session_id"),
        ("dim_member", "member_id"),
        ("bridge_gym_workout", "gym_id, workout_type_id"),
    )
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, count({column}) AS violations,
               count(DISTINCT {column}) AS missing_keys
        FROM {child} ANTI JOIN {parent} USING ({column})"""
    for child, column, parent in (
        ("bridge_gym_workout", "gym_id", "dim_gym"),
        ("bridge_gym_workout", "workout_type_id", "dim_workout_type"),
        ("dim_member", "gym_id", "dim_gym"),
        *(("fact_session", column, parent) for column, parent in PARENTS.items()),
    )
)

SHARED_PROFILES = f"""
    SELECT {PROFILE}, count(*) AS members, min(member_id) AS first_member_id,
           string_agg(member_id, ', ' ORDER BY member_id) AS member_ids
    FROM dim_member GROUP BY ALL HAVING members > 1"""

SHARED_PROFILE_MEMBERS = f"""
    SELECT *, count(*) OVER same AS members, min(member_id) OVER same AS first_member_id
    FROM dim_member WINDOW same AS (PARTITION BY {PROFILE}) QUALIFY members > 1"""

MISMATCHED_BANDS = f"""
    SELECT session_id, member_id, bmi, stored.bmi_category_id AS stored_category_id,
           fitting.bmi_category_id AS expected_category_id
    FROM {MEMBER_SESSIONS} AS stored
    LEFT JOIN dim_bmi_category AS fitting ON bmi_min <= bmi AND bmi < bmi_max
    WHERE stored_category_id IS DISTINCT FROM expected_category_id"""
