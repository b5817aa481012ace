"""DuckDB reference queries that give the expected output of the load jobs in tests."""

from pulsemart.model.sql import (
    CONTENT,
    EXTRACT,
    MEASURES,
    OFFERS,
    PROFILE,
    VALID_MEASURES,
    VALID_PROFILE,
    total,
)
from pulsemart.plans.reporting.sql import gym_kpis

_GYM_CUMULATIVE_SHARES = (
    "[0.22, 0.40, 0.55, 0.67, 0.77, 0.85, 0.91, 0.95, 0.98]::DOUBLE[]"
)

_FIELD_TYPES = {
    "row_id": "BIGINT",
    "age": "BIGINT",
    "gender": "VARCHAR",
    "weight_kg": "DOUBLE",
    "height_m": "DOUBLE",
    "max_bpm": "BIGINT",
    "avg_bpm": "BIGINT",
    "resting_bpm": "BIGINT",
    "duration_hours": "DOUBLE",
    "calories": "DOUBLE",
    "workout_type": "VARCHAR",
    "fat_pct": "DOUBLE",
    "water_liters": "DOUBLE",
    "days_per_week": "BIGINT",
    "experience_id": "BIGINT",
    "bmi": "DOUBLE",
}
_NUMBER_PATTERNS = {"BIGINT": r"-?\d+", "DOUBLE": r"-?(\d+\.?\d*|\.\d+)"}
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_FIELD_CASTS = ", ".join(
    f"TRY_CAST(f[{i}] AS {sql_type}) AS {name}"
    for i, (name, sql_type) in enumerate(_FIELD_TYPES.items(), 1)
)
_TYPE_CHECKS = " AND ".join(
    f"""(f[{i}] IS NULL OR regexp_full_match(f[{i}], '{_NUMBER_PATTERNS[sql_type]}')
                           AND TRY_CAST(f[{i}] AS {sql_type}) IS NOT NULL)"""
    for i, sql_type in enumerate(_FIELD_TYPES.values(), 1)
    if sql_type in _NUMBER_PATTERNS
)
_DATA_LINES = f"""(
    SELECT line_id, file_name, line_no, {_FIELD_CASTS},
           (regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{15}}')
            AND f[1] IS NOT NULL AND {_TYPE_CHECKS}) IS TRUE AS good
    FROM (SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
                     FOR x IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS f
          FROM extract_lines WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')))"""


def _members_sql(profiles: str) -> str:
    return f"""(
        SELECT member_id, (1 + len([c FOR c IN {_GYM_CUMULATIVE_SHARES} IF member_id > n * c]))::BIGINT AS gym_id,
               {PROFILE}
        FROM (SELECT *, row_number() OVER (ORDER BY {PROFILE}) AS member_id, count(*) OVER () AS n
              FROM {profiles}))"""


def _profiles_sql(extract: str) -> str:
    return f"(SELECT DISTINCT {PROFILE} FROM {extract} WHERE {VALID_PROFILE})"


def _resolved_records_sql(extract: str, members: str | None = None) -> str:
    """Build a subquery that resolves each extract record's dimension keys and rejection reason.

    ``members`` defaults to the members derived from the extract itself.
    """
    return f"""(
        SELECT row_id, member_id, gym_id, workout_type AS source_type, experience_id,
               bmi_category_id,
               DATE '2025-01-01' + ((row_id::HUGEINT - 1) % 365)::INTEGER AS date_key, {MEASURES},
               if(workout_type_id IN offers, workout_type_id,
                  offers[((row_id::HUGEINT - 1) % len(offers))::BIGINT + 1]) AS workout_type_id,
               CASE WHEN NOT {VALID_PROFILE} THEN 'profile'
                    WHEN types.workout_type_id IS NULL THEN 'workout_type'
                    WHEN bmi_category_id IS NULL THEN 'band'
                    WHEN row_id < 1 THEN 'date'
                    WHEN label IS NULL THEN 'experience'
                    WHEN NOT {VALID_MEASURES} THEN 'measure'
                    WHEN offers IS NULL THEN 'offer' END AS reason
        FROM {extract}
        LEFT JOIN {members or _members_sql(_profiles_sql(extract))} USING ({PROFILE})
        LEFT JOIN dim_workout_type AS types USING (workout_type)
        LEFT JOIN dim_experience USING (experience_id)
        LEFT JOIN dim_bmi_category ON bmi_min <= bmi AND bmi < bmi_max
        LEFT JOIN (SELECT gym_id, list_sort(list(workout_type_id)) AS offers
                   FROM {OFFERS} GROUP BY ALL) USING (gym_id))"""


_LOADED_RECORDS = f"(FROM {_resolved_records_sql(EXTRACT)} WHERE reason IS NULL)"

STAGED_EXTRACT = f"""
    SELECT * EXCLUDE (file_name, line_no, good) FROM {_DATA_LINES} WHERE good
    QUALIFY line_id = min(line_id) OVER (PARTITION BY row_id)"""

FILE_OUTCOMES = f"""
    SELECT file_name, count(good) AS data_lines, count(*) FILTER (NOT good) AS malformed_lines,
           min(line_no) FILTER (NOT good) AS first_bad_line, malformed_lines = 0 AS accepted,
           if(accepted, data_lines, 0) AS loaded_rows
    FROM (SELECT DISTINCT file_name FROM extract_lines) LEFT JOIN {_DATA_LINES} USING (file_name)
    GROUP BY file_name"""

CATALOG_LISTING = f"""
    SELECT 'dim_bmi_category' AS table_name, bmi_category_id AS id, bmi_category AS name,
           bmi_min, bmi_max
    FROM dim_bmi_category
    UNION ALL SELECT 'dim_gym', gym_id, gym_name, NULL, NULL FROM dim_gym
    UNION ALL SELECT 'dim_workout_type', *, NULL, NULL FROM dim_workout_type
    UNION ALL SELECT 'dim_experience', *, NULL, NULL FROM dim_experience
    UNION ALL SELECT 'bridge_gym_workout', gym_id, workout_type, NULL, NULL
              FROM {OFFERS} NATURAL JOIN dim_workout_type"""

DERIVED_MEMBERS = f"FROM {_members_sql(_profiles_sql('raw_sessions'))}"

MERGED_MEMBERS = f"""
    SELECT *, false AS is_new FROM dim_member
    UNION ALL
    SELECT member_id + (SELECT coalesce(max(member_id), 0) FROM dim_member), gym_id, {PROFILE}, true
    FROM {_members_sql(f"({_profiles_sql('raw_sessions')} EXCEPT SELECT {PROFILE} FROM dim_member)")}"""

_DEDUPLICATED_MEMBERS = f"""(
    FROM ({MERGED_MEMBERS}) QUALIFY member_id = min(member_id) OVER (PARTITION BY {PROFILE}))"""

INCREMENT_OUTCOMES = f"""
    WITH records AS {_resolved_records_sql(EXTRACT, _DEDUPLICATED_MEMBERS)}
    SELECT row_id, reason,
           row_number() OVER (ORDER BY row_id)
               + (SELECT coalesce(max(session_id), 0) FROM fact_session) AS session_id,
           gym_id, member_id NOT IN (SELECT member_id FROM dim_member) AS new_member, {CONTENT}
    FROM records WHERE reason IS NULL
    UNION ALL BY NAME SELECT row_id, reason FROM records WHERE reason IS NOT NULL"""

PROFILE_IDS = f"""
    SELECT row_id,
           dense_rank() OVER (ORDER BY {PROFILE.replace(",", " NULLS FIRST,")} NULLS FIRST)
               AS profile_id,
           count(*) OVER (PARTITION BY {PROFILE}) AS profile_rows
    FROM {EXTRACT}"""

LOADED_SESSIONS = f"""
    SELECT row_id, row_number() OVER (ORDER BY row_id) AS session_id, {CONTENT} FROM {_LOADED_RECORDS}"""

REJECTED_RECORDS = f"SELECT row_id, reason FROM {_resolved_records_sql(EXTRACT)} WHERE reason IS NOT NULL"

REMAP_IMPACT = f"""
    SELECT gym_id, source_type, workout_type AS loaded_type,
           source_type <> workout_type AS remapped,
           count(*) AS sessions, {total("calories")} AS total_calories
    FROM {_LOADED_RECORDS} JOIN dim_workout_type USING (workout_type_id) GROUP BY ALL"""

REBUILT_OBJECTS = f"""
    WITH loaded AS {_LOADED_RECORDS}
    SELECT 'fact_session' AS object_name, count(*) AS n, count(*) AS sessions FROM loaded
    UNION ALL SELECT 'view_monthly_kpis', count(DISTINCT (month(date_key), workout_type_id)),
                     count(*)
              FROM loaded
    UNION ALL SELECT 'view_gym_kpis', (SELECT count(*) FROM {OFFERS}), count(*)
              FROM loaded
    UNION ALL SELECT 'view_member_kpis', count(DISTINCT member_id), count(*) FROM loaded
    UNION ALL SELECT 'dim_member', count(*), NULL FROM {_profiles_sql("raw_sessions")}
    UNION ALL SELECT 'dim_calendar', 365, NULL
    UNION ALL SELECT 'dim_gym', count(*), NULL FROM dim_gym
    UNION ALL SELECT 'dim_workout_type', count(*), NULL FROM dim_workout_type
    UNION ALL SELECT 'bridge_gym_workout', count(*), NULL FROM {OFFERS}
    UNION ALL SELECT 'dim_experience', count(*), NULL FROM dim_experience
    UNION ALL SELECT 'dim_bmi_category', count(*), NULL FROM dim_bmi_category"""

GYM_KPIS_FROM_FILES = gym_kpis(
    f"(FROM {_resolved_records_sql(f'({STAGED_EXTRACT})')} WHERE reason IS NULL)"
)
