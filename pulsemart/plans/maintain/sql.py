"""DuckDB reference queries that give the expected results of the maintenance jobs in tests."""

from pulsemart.model.sql import (
    CALENDAR,
    CONTENT,
    FEED,
    MEMBER_SESSIONS,
    NEW_SESSIONS,
    OFFERS,
    PARENTS,
    PROFILE,
    WINNING_CORRECTIONS,
    monthly_kpis,
)

APPENDED_SESSIONS = f"""
    SELECT feed_id,
           row_number() OVER (ORDER BY feed_id)
               + (SELECT coalesce(max(session_id), 0) FROM fact_session) AS session_id,
           {CONTENT}
    FROM {NEW_SESSIONS}"""

BATCH_OUTCOMES = f"""
    SELECT batch_id, count(*) AS records, count(*) FILTER (NOT is_valid) AS invalid_records,
           min(feed_id) FILTER (NOT is_valid) AS first_invalid_feed_id,
           if(invalid_records = 0, records, 0) AS appended
    FROM {FEED} WHERE session_id IS NULL GROUP BY batch_id"""

BACKLOG_BY_MONTH = f"""
    SELECT date_trunc('month', sent_at)::DATE AS sent_month, count(*) FILTER (is_valid) AS appended,
           count(*) FILTER (NOT is_valid) AS rejected,
           coalesce(sum(calories) FILTER (is_valid), 0) AS total_calories
    FROM {FEED} WHERE session_id IS NULL GROUP BY ALL"""

CORRECTED_SESSIONS = f"""
    WITH winners AS {WINNING_CORRECTIONS}
    SELECT *, 'kept' AS outcome FROM fact_session ANTI JOIN winners USING (session_id)
    UNION ALL
    SELECT session_id, {CONTENT},
           if(session_id IN (SELECT session_id FROM fact_session), 'updated', 'inserted')
    FROM winners"""

REFRESHED_MONTHLY_KPIS = monthly_kpis(
    f"(SELECT {CONTENT} FROM ({CORRECTED_SESSIONS}) UNION ALL SELECT {CONTENT} FROM {NEW_SESSIONS})"
)

UNOFFERED_REPAIRS = f"""
    SELECT session_id, gym_id, workout_type_id AS old_type_id,
           offers[if(session_id < 1, 1, (session_id - 1) % len(offers) + 1)] AS new_type_id
    FROM (FROM {MEMBER_SESSIONS} ANTI JOIN {OFFERS} USING (gym_id, workout_type_id))
    LEFT JOIN (SELECT gym_id, list_sort(list(workout_type_id)) AS offers
               FROM {OFFERS} GROUP BY ALL) USING (gym_id)"""

RELOADED_SESSIONS = f"""
    SELECT session_id, min(session_id) OVER same AS kept_session_id, count(*) OVER same AS copies
    FROM fact_session WINDOW same AS (PARTITION BY {CONTENT})
    QUALIFY session_id > kept_session_id"""

UNCHANGED_SESSIONS = "SELECT * FROM fact_session"

_NEW_IN_TWO_YEARS = NEW_SESSIONS.replace(CALENDAR, CALENDAR.replace("365", "730"))

TWO_YEAR_MONTHLY_KPIS = monthly_kpis(
    f"(SELECT {CONTENT} FROM fact_session UNION ALL SELECT {CONTENT} FROM {_NEW_IN_TWO_YEARS})",
    "year(date_key) IN (2025, 2026)",
)

UPDATED_SESSIONS = f"""
    WITH corrected AS (
        FROM ({CORRECTED_SESSIONS})
        LEFT JOIN (SELECT session_id, feed_id FROM {WINNING_CORRECTIONS}) USING (session_id)),
    sessions AS (
        FROM corrected
        UNION ALL
        SELECT row_number() OVER (ORDER BY feed_id)
                   + (SELECT coalesce(max(session_id), 0) FROM corrected),
               {CONTENT}, 'appended', feed_id
        FROM {NEW_SESSIONS}),
    judged AS (
        SELECT sessions.*, (workout_type_id NOT IN offers) IS TRUE AS repaired,
               offers[if(session_id < 1, 1, (session_id - 1) % len(offers) + 1)] AS substitute
        FROM sessions LEFT JOIN dim_member USING (member_id)
        LEFT JOIN (SELECT gym_id, list_sort(list(workout_type_id)) AS offers
                   FROM {OFFERS} GROUP BY ALL) USING (gym_id))
    SELECT * EXCLUDE (substitute)
             REPLACE (if(repaired, substitute, workout_type_id) AS workout_type_id)
    FROM judged"""

_MEMBERS_WITH_GYM = "(FROM dim_member SEMI JOIN dim_gym USING (gym_id))"
_FOREIGN_KEY_CHECKS = ", ".join(
    f"if({key} NOT IN (SELECT {key} FROM {parent}), '{key}', NULL)"
    for key, parent in sorted((PARENTS | {"member_id": _MEMBERS_WITH_GYM}).items())
)

ORPHANED_ROWS = f"""
    WITH gone AS (SELECT member_id FROM dim_member ANTI JOIN dim_gym USING (gym_id))
    SELECT 'fact_session' AS table_name, session_id AS id,
           concat_ws(', ', {_FOREIGN_KEY_CHECKS}) AS broken_columns,
           member_id IN (FROM gone) AS cascaded
    FROM fact_session WHERE broken_columns <> ''
    UNION ALL SELECT 'dim_member', member_id, 'gym_id', false FROM gone"""

MERGED_DUPLICATES = f"""
    SELECT removed.*, count(session_id) AS moved_sessions,
           count(*) FILTER (old.gym_id IS NOT NULL AND new.gym_id IS NULL) AS newly_unoffered
    FROM (SELECT member_id, gym_id, min(member_id) OVER same AS kept_member_id,
                 arg_min(gym_id, member_id) OVER same AS kept_gym_id
          FROM dim_member WINDOW same AS (PARTITION BY {PROFILE})
          QUALIFY member_id > kept_member_id) AS removed
    LEFT JOIN fact_session AS f ON f.member_id = removed.member_id
    LEFT JOIN {OFFERS} AS old ON old.gym_id = removed.gym_id
                             AND old.workout_type_id = f.workout_type_id
    LEFT JOIN {OFFERS} AS new ON new.gym_id = kept_gym_id
                             AND new.workout_type_id = f.workout_type_id
    GROUP BY ALL"""
