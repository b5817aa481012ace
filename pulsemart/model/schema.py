"""Schemas and constraints for the eight warehouse tables, and schemas for the raw inputs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pulsemart.operators.rules import Check, ForeignKey, OneOf, Range, TableSpec

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Allowed values for categorical columns.
GENDERS = ("Male", "Female")
EXPERIENCE_LABELS = ("Beginner", "Intermediate", "Advanced")
BMI_CATEGORIES = ("Underweight", "Normal", "Overweight", "Obese")

# Plausibility checks for member profiles. Extracts have no member id, so the profile is the
# natural key, and member ids are assigned in the sort order of these columns.
PROFILE_RULES = (
    OneOf("gender", GENDERS),
    Range("age", 10, 90),
    Range("height_m", 0.5, 2.5, "()"),
    Range("weight_kg", 20, 250, "()"),
    Range("fat_pct", 0, 60),
    Range("bmi", 0, 100, "()"),
)
PROFILE_COLUMNS = tuple(rule.column for rule in PROFILE_RULES)

# Plausibility checks for session measures.
MEASURE_RULES = (
    Range("max_bpm", 60, 250),
    Range("avg_bpm", 40, 220),
    Range("resting_bpm", 30, 120),
    Range("duration_hours", 0, 5, "(]"),
    Range("calories", 0, ends="[)"),
    Range("water_liters", 0, 10),
    Range("days_per_week", 0, 7),
)
MEASURE_COLUMNS = tuple(rule.column for rule in MEASURE_RULES)

DIM_GYM = TableSpec(
    "dim_gym",
    _build_schema(gym_id=_LONG, gym_name=_TEXT, offered_types=_TEXT),
    primary_key=("gym_id",),
    unique=(("gym_name",),),
)

DIM_WORKOUT_TYPE = TableSpec(
    "dim_workout_type",
    _build_schema(workout_type_id=_LONG, workout_type=_TEXT),
    primary_key=("workout_type_id",),
    unique=(("workout_type",),),
)

BRIDGE_GYM_WORKOUT = TableSpec(
    "bridge_gym_workout",
    _build_schema(gym_id=_LONG, workout_type_id=_LONG),
    primary_key=("gym_id", "workout_type_id"),
    foreign_keys=(
        ForeignKey("gym_id", "dim_gym"),
        ForeignKey("workout_type_id", "dim_workout_type"),
    ),
)

DIM_EXPERIENCE = TableSpec(
    "dim_experience",
    _build_schema(experience_id=_LONG, label=_TEXT),
    primary_key=("experience_id",),
    unique=(("label",),),
    checks=(Range("experience_id", 1, 3), OneOf("label", EXPERIENCE_LABELS)),
)

DIM_BMI_CATEGORY = TableSpec(
    "dim_bmi_category",
    _build_schema(
        bmi_category_id=_LONG, bmi_category=_TEXT, bmi_min=_DOUBLE, bmi_max=_DOUBLE
    ),
    primary_key=("bmi_category_id",),
    unique=(("bmi_category",),),
    checks=(
        OneOf("bmi_category", BMI_CATEGORIES),
        Range("bmi_min", 0),
        Check("bmi_max:above_min", "bmi_max > bmi_min AND NOT isnan(bmi_max)"),
    ),
)

DIM_CALENDAR = TableSpec(
    "dim_calendar",
    _build_schema(
        date_key=_DATE,
        date_display=_TEXT,
        day=_LONG,
        month=_LONG,
        year=_LONG,
        weekday=_LONG,
    ),
    primary_key=("date_key",),
    checks=(
        Range("day", 1, 31),
        Range("month", 1, 12),
        Range("year", 1900, 2100),
        Range("weekday", 0, 6),
    ),
)

DIM_MEMBER = TableSpec(
    "dim_member",
    _build_schema(
        member_id=_LONG,
        gym_id=_LONG,
        gender=_TEXT,
        age=_LONG,
        height_m=_DOUBLE,
        weight_kg=_DOUBLE,
        fat_pct=_DOUBLE,
        bmi=_DOUBLE,
    ),
    primary_key=("member_id",),
    unique=(PROFILE_COLUMNS,),
    checks=PROFILE_RULES,
    foreign_keys=(ForeignKey("gym_id", "dim_gym"),),
)

FACT_SESSION = TableSpec(
    "fact_session",
    _build_schema(
        session_id=_LONG,
        date_key=_DATE,
        member_id=_LONG,
        workout_type_id=_LONG,
        experience_id=_LONG,
        bmi_category_id=_LONG,
        max_bpm=_LONG,
        avg_bpm=_LONG,
        resting_bpm=_LONG,
        duration_hours=_DOUBLE,
        calories=_DOUBLE,
        water_liters=_DOUBLE,
        days_per_week=_LONG,
    ),
    primary_key=("session_id",),
    checks=MEASURE_RULES,
    foreign_keys=(
        ForeignKey("date_key", "dim_calendar"),
        ForeignKey("member_id", "dim_member", parent_grows=True),
        ForeignKey("workout_type_id", "dim_workout_type"),
        ForeignKey("experience_id", "dim_experience"),
        ForeignKey("bmi_category_id", "dim_bmi_category"),
    ),
)

# All session columns except the primary key.
SESSION_CONTENT_COLUMNS = tuple(FACT_SESSION.columns[1:])

CATALOG_SPECS = (
    DIM_GYM,
    DIM_WORKOUT_TYPE,
    BRIDGE_GYM_WORKOUT,
    DIM_EXPERIENCE,
    DIM_BMI_CATEGORY,
)
WAREHOUSE_SPECS = (*CATALOG_SPECS, DIM_CALENDAR, DIM_MEMBER, FACT_SESSION)

# Schema of the flat extract. Column order matches the CSV files.
RAW_SESSIONS_SCHEMA = _build_schema(
    row_id=_LONG,
    age=_LONG,
    gender=_TEXT,
    weight_kg=_DOUBLE,
    height_m=_DOUBLE,
    max_bpm=_LONG,
    avg_bpm=_LONG,
    resting_bpm=_LONG,
    duration_hours=_DOUBLE,
    calories=_DOUBLE,
    workout_type=_TEXT,
    fat_pct=_DOUBLE,
    water_liters=_DOUBLE,
    days_per_week=_LONG,
    experience_id=_LONG,
    bmi=_DOUBLE,
)

EXTRACT_LINES_SCHEMA = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
)

# Incoming feed records. session_id is null for new sessions and set for corrections.
SESSION_FEED_SCHEMA = StructType(
    [
        *_build_schema(feed_id=_LONG, batch_id=_LONG, sent_at=TimestampNTZType()),
        *FACT_SESSION.schema,
    ]
)

DRAFT_BMI_BANDS_SCHEMA = _build_schema(
    draft_id=_LONG, scheme=_TEXT, bmi_category=_TEXT, bmi_min=_DOUBLE, bmi_max=_DOUBLE
)

SCHEMAS = {
    **{spec.name: spec.schema for spec in WAREHOUSE_SPECS},
    "raw_sessions": RAW_SESSIONS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "session_feed": SESSION_FEED_SCHEMA,
    "draft_bmi_bands": DRAFT_BMI_BANDS_SCHEMA,
}
