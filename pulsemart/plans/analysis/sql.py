"""DuckDB reference queries that define the expected results of the analysis jobs in tests."""

from itertools import combinations

from pulsemart.model.sql import (
    CALENDAR,
    IN_CALENDAR,
    MEMBER_SESSIONS,
    OFFERS,
    TYPED_SESSIONS,
    amount,
    mean,
    ratio,
    total,
    units,
)

_CALORIES = units("calories")
_HOURS = units("duration_hours")
_GYM_DAYS = f"""(
    SELECT gym_id, unnest((SELECT list(date_key) FROM {CALENDAR})) AS date_key FROM dim_gym)"""

CALENDAR_ACTIVITY = f"""
    SELECT date_key, strftime(date_key, '%d/%m/%Y') AS date_display, day(date_key) AS day,
           month(date_key) AS month, year(date_key) AS year, dayofweek(date_key) AS weekday,
           count(session_id) AS sessions, coalesce({total("calories")}, 0) AS total_calories,
           {mean("calories")} AS avg_calories
    FROM {CALENDAR} LEFT JOIN fact_session USING (date_key) GROUP BY ALL"""

DAILY_OFFER_GRID = f"""
    SELECT date_key, gym_id, workout_type_id, count(session_id) AS sessions,
           count(DISTINCT member_id) AS members, coalesce({total("calories")}, 0) AS total_calories,
           {mean("calories")} AS avg_calories
    FROM {_GYM_DAYS} JOIN {OFFERS} USING (gym_id)
    LEFT JOIN {MEMBER_SESSIONS} USING (date_key, gym_id, workout_type_id) GROUP BY ALL"""

GYM_MONTHLY_CHANGE = f"""
    WITH months AS (
        SELECT gym_id, month(date_key) AS month, count(session_id) AS sessions,
               coalesce(sum({_CALORIES}), 0) AS burned
        FROM {_GYM_DAYS} LEFT JOIN {MEMBER_SESSIONS} USING (gym_id, date_key) GROUP BY ALL)
    SELECT gym_id, month, sessions, {amount("burned")} AS total_calories,
           {amount("ytd")} AS calories_ytd,
           {ratio("(100 * (burned - prior))", "prior")} AS change_pct
    FROM (SELECT *, sum(burned) OVER in_time AS ytd, lag(burned) OVER in_time AS prior
          FROM months WINDOW in_time AS (PARTITION BY gym_id ORDER BY month))"""

WEEKDAY_PROFILE = f"""
    SELECT gym_id, dayofweek(date_key) AS weekday, count(DISTINCT date_key) AS calendar_days,
           count(session_id) AS sessions, {ratio("sessions", "calendar_days")} AS sessions_per_day,
           coalesce({amount(f"sum({_HOURS})", "calendar_days")}, 0) AS hours_per_day
    FROM {_GYM_DAYS} LEFT JOIN {MEMBER_SESSIONS} USING (gym_id, date_key) GROUP BY 1, 2"""

KPI_SUBTOTALS = f"""
    SELECT grouping(gym_id, workout_type, month) AS rollup_level, gym_id, workout_type, month,
           count(*) AS sessions, count(DISTINCT member_id) AS members,
           {total("calories")} AS total_calories, {mean("calories")} AS avg_calories
    FROM (SELECT *, month(date_key) AS month FROM {MEMBER_SESSIONS}
          NATURAL JOIN dim_gym NATURAL JOIN dim_workout_type WHERE {IN_CALENDAR})
    GROUP BY CUBE (gym_id, workout_type, month) HAVING sessions > 0"""

ROLLING_ACTIVE_MEMBERS = f"""
    SELECT d.gym_id, d.date_key,
           count(DISTINCT member_id) FILTER (s.date_key = d.date_key) AS active_1d,
           count(DISTINCT member_id) FILTER (s.date_key > d.date_key - 7) AS active_7d,
           count(DISTINCT member_id) AS active_28d
    FROM {_GYM_DAYS} AS d LEFT JOIN {MEMBER_SESSIONS} AS s
      ON s.gym_id = d.gym_id AND s.date_key BETWEEN d.date_key - 27 AND d.date_key
    GROUP BY 1, 2"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT member_id, gym_id, min(month(date_key)) AS cohort_month,
               list(month(date_key)) AS active
        FROM {MEMBER_SESSIONS} WHERE {IN_CALENDAR} GROUP BY ALL)
    SELECT gym_id, cohort_month, months_since, count(*) AS cohort_members,
           count(*) FILTER (cohort_month + months_since IN active) AS active_members,
           active_members / cohort_members AS retention
    FROM (SELECT *, unnest(range(13 - cohort_month)) AS months_since FROM members)
    GROUP BY 1, 2, 3"""

TOP_MEMBERS_PER_GYM = f"""
    SELECT *, rank() OVER (PARTITION BY gym_id, month ORDER BY total_calories DESC) AS rnk
    FROM (SELECT gym_id, month(date_key) AS month, member_id, count(*) AS sessions,
                 {total("calories")} AS total_calories
          FROM {MEMBER_SESSIONS} WHERE {IN_CALENDAR} GROUP BY ALL)
    QUALIFY rnk <= 5"""

UNOFFERED_DEMAND = f"""
    SELECT gym_id, gym_name, workout_type, count(*) AS sessions,
           count(DISTINCT member_id) AS members,
           {ratio("(100 * count(*))", "max(gym_sessions)")} AS session_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY gym_id) AS gym_sessions
          FROM {MEMBER_SESSIONS} NATURAL JOIN dim_gym NATURAL JOIN dim_workout_type)
    ANTI JOIN {OFFERS} USING (gym_id, workout_type_id) GROUP BY ALL"""

IDLE_MEMBERS = """
    SELECT member_id, gym_id, count(date_key) AS earlier_sessions, max(date_key) AS last_date
    FROM dim_member
    LEFT JOIN (FROM fact_session WHERE date_key < '2025-10-01') USING (member_id)
    WHERE member_id NOT IN (SELECT member_id FROM fact_session
                            WHERE date_key BETWEEN '2025-10-01' AND '2025-12-31')
    GROUP BY ALL"""

MEMBER_TYPE_LISTS = f"""
    WITH done AS (SELECT DISTINCT member_id, workout_type_id, workout_type FROM {TYPED_SESSIONS}),
         untried AS (FROM (FROM dim_member NATURAL JOIN {OFFERS}
                                           NATURAL JOIN dim_workout_type)
                     ANTI JOIN done USING (member_id, workout_type_id))
    SELECT member_id, gym_id,
           (SELECT string_agg(workout_type, ', ' ORDER BY workout_type_id) FROM done
            WHERE member_id = m.member_id) AS types_done,
           (SELECT string_agg(workout_type, ', ' ORDER BY workout_type_id) FROM untried
            WHERE member_id = m.member_id) AS types_untried
    FROM dim_member AS m"""

DECLARED_VS_ACTUAL_FREQUENCY = f"""
    SELECT member_id, last(days_per_week ORDER BY date_key, session_id) AS declared_days,
           count(DISTINCT date_key) AS active_days,
           date_diff('day', date_trunc('week', min(date_key)), max(date_key)) // 7 + 1
               AS weeks,
           {ratio("active_days", "weeks")} AS actual_days
    FROM {MEMBER_SESSIONS} WHERE {IN_CALENDAR} GROUP BY member_id"""

EXPERIENCE_DEMOGRAPHICS = f"""
    SELECT label AS experience, gender, age // 10 * 10 AS age_group, count(*) AS sessions,
           count(DISTINCT member_id) AS members,
           {ratio(f"sum({_CALORIES})", f"sum({_HOURS})")} AS calories_per_hour,
           {ratio(f"sum({units('water_liters')})", f"sum({_HOURS})")} AS water_per_hour,
           {mean("resting_bpm", 1)} AS avg_resting_bpm, {mean("max_bpm", 1)} AS avg_max_bpm
    FROM {MEMBER_SESSIONS} NATURAL JOIN dim_experience GROUP BY ALL"""

BANDS_BY_SCHEME = """
    SELECT member_id, draft_id, scheme, bmi_category, bmi
    FROM dim_member JOIN draft_bmi_bands
      ON bmi_min <= bmi AND coalesce(bmi < bmi_max AND NOT isnan(bmi_max), true)"""

LINKED_PROFILES = f"""
    WITH RECURSIVE links AS (
        SELECT a.member_id, b.member_id AS other
        FROM dim_member AS a JOIN dim_member AS b USING (gender, age, height_m)
        WHERE abs({units("a.weight_kg")} - {units("b.weight_kg")}) <= {units("0.5")}
          AND abs({units("a.fat_pct")} - {units("b.fat_pct")}) <= {units("0.3")}),
    reached AS (
        FROM links
        UNION SELECT reached.member_id, links.other
              FROM reached JOIN links ON reached.other = links.member_id)
    SELECT member_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY ALL"""

SESSION_RANKS = """
    SELECT session_id, calories,
           row_number() OVER (ORDER BY calories DESC, duration_hours, session_id) AS row_no,
           rank() OVER (ORDER BY calories DESC) AS rnk, count(*) OVER () AS total_sessions
    FROM fact_session"""

NUMBERED_MEMBER_SESSIONS = """
    SELECT session_id, member_id, date_key, row_number() OVER in_time AS session_no,
           date_key - lag(date_key) OVER in_time AS days_since_previous,
           sum(calories) OVER in_time AS calories_so_far
    FROM fact_session WINDOW in_time AS (PARTITION BY member_id ORDER BY date_key, session_id)"""

SESSION_DEVIATIONS = f"""
    SELECT session_id, calories, {amount("type_sum", "type_n")} AS type_mean,
           {amount(f"{_CALORIES} * type_n - type_sum", "type_n")} AS diff_vs_type,
           {amount("own_sum", "own_n")} AS member_mean,
           {amount(f"{_CALORIES} * own_n - own_sum", "own_n")} AS diff_vs_member
    FROM (SELECT *, sum({_CALORIES}) OVER of_type AS type_sum, count(*) OVER of_type AS type_n,
                 sum({_CALORIES}) OVER own AS own_sum, count(*) OVER own AS own_n
          FROM fact_session
          WINDOW of_type AS (PARTITION BY workout_type_id),
                 own AS (PARTITION BY member_id, workout_type_id))"""

CALORIE_FENCE_OUTLIERS = f"""
    WITH quartiles AS (
        SELECT workout_type_id, list_sort(list(calories)) AS sorted,
               sorted[(count(*) + 3) // 4] AS q1, sorted[(3 * count(*) + 3) // 4] AS q3
        FROM fact_session GROUP BY 1)
    SELECT session_id, workout_type, calories, q1, q3,
           CASE WHEN 2 * {_CALORIES} < 5 * {units("q1")} - 3 * {units("q3")} THEN 'low'
                WHEN 2 * {_CALORIES} > 5 * {units("q3")} - 3 * {units("q1")} THEN 'high' END AS side
    FROM {TYPED_SESSIONS} JOIN quartiles USING (workout_type_id) WHERE side IS NOT NULL"""

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT workout_type, '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS sessions,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM {MEMBER_SESSIONS} NATURAL JOIN dim_workout_type GROUP BY 1"""
    for a, b in combinations(
        (
            "age",
            "avg_bpm",
            "calories",
            "duration_hours",
            "fat_pct",
            "water_liters",
            "weight_kg",
        ),
        2,
    )
)
