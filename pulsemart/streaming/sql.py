"""DuckDB reference queries for tests: each stream's expected output once all records have arrived."""

from pulsemart.model.sql import (
    CONTENT,
    EXTRACT,
    MEASURES,
    NEW_SESSIONS,
    PROFILE,
    VALID_MEASURES,
    VALID_PROFILE,
    WINNING_CORRECTIONS,
    monthly_kpis,
)

ACCEPTED_RECORDS = f"""
    SELECT row_id, DATE '2025-01-01' + ((row_id - 1) % 365)::INTEGER AS date_key, workout_type_id,
           experience_id, bmi_category_id, {PROFILE}, {MEASURES}
    FROM {EXTRACT} NATURAL JOIN dim_workout_type NATURAL JOIN dim_experience
    JOIN dim_bmi_category ON bmi_min <= bmi AND bmi < bmi_max
    WHERE row_id >= 1 AND {VALID_PROFILE} AND {VALID_MEASURES}"""

UPSERTED_SESSIONS = f"""
    SELECT session_id, feed_id, session_id IN (SELECT session_id FROM fact_session) AS was_stored,
           {CONTENT}
    FROM {WINNING_CORRECTIONS}"""

UNOFFERED_ALERTS = """
    SELECT DISTINCT feed_id, batch_id, sent_at, member_id, gym_id, workout_type_id
    FROM (FROM session_feed JOIN dim_member USING (member_id) WHERE workout_type_id IS NOT NULL)
    ANTI JOIN bridge_gym_workout USING (gym_id, workout_type_id)"""

LIVE_MONTHLY_KPIS = monthly_kpis(NEW_SESSIONS)

GYM_WEEKLY_LOAD = f"""
    SELECT gym_id, date_key - back::INTEGER AS window_start, window_start + 6 AS window_end,
           count(*) AS sessions, sum(duration_hours) AS total_hours
    FROM (SELECT *, unnest(range(7)) AS back FROM {NEW_SESSIONS} JOIN dim_member USING (member_id))
    GROUP BY 1, 2"""

LIVE_MEMBER_KPIS = f"""
    SELECT member_id, count(*) AS sessions, sum(calories) AS total_calories,
           max(calories) AS best_calories, min(date_key) AS first_date, max(date_key) AS last_date,
           last(experience_id ORDER BY date_key, feed_id) AS experience_id
    FROM {NEW_SESSIONS} GROUP BY ALL"""

TOP_SESSIONS_BOARD = f"""
    SELECT feed_id, workout_type, member_id, calories,
           rank() OVER (PARTITION BY workout_type_id ORDER BY calories DESC) AS rnk
    FROM {NEW_SESSIONS} NATURAL JOIN dim_workout_type QUALIFY rnk <= 5"""

TRAINING_SPELLS = f"""
    WITH gaps AS (
        SELECT *, date_key - lag(date_key) OVER (PARTITION BY member_id ORDER BY date_key) AS gap
        FROM {NEW_SESSIONS})
    SELECT member_id, min(date_key) AS first_date, max(date_key) AS last_date, count(*) AS sessions,
           sum(calories) AS total_calories
    FROM (SELECT *,
                 count(*) FILTER (gap > 14) OVER (PARTITION BY member_id ORDER BY date_key) AS spell
          FROM gaps)
    GROUP BY member_id, spell"""

DAILY_CLOSE = f"""
    SELECT date_key, count(*) FILTER (delay <= 3) AS on_time_sessions,
           coalesce(sum(calories) FILTER (delay <= 3), 0) AS on_time_calories,
           count(*) FILTER (delay > 3) AS late_sessions,
           coalesce(sum(calories) FILTER (delay > 3), 0) AS late_calories,
           max(delay) AS max_delay_days
    FROM (SELECT *, sent_at::DATE - date_key AS delay FROM {NEW_SESSIONS}) GROUP BY ALL"""
