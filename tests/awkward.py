"""Synthetic test tables covering edge cases that are rare in ordinary data.

Values are sampled from short lists, so ties, duplicates and rounding midpoints are common. The data
is skewed: one member, one profile, one batch and one record each make up about a third of a table.
"""

import math
import random
from datetime import date, datetime, timedelta

from pulsemart.model.schema import RAW_SESSIONS_SCHEMA, SESSION_CONTENT_COLUMNS
from pulsemart.model.seeds import build_seed_rows

NAN, INF = math.nan, math.inf

# Maps each column to (valid values including boundary values, invalid values).
FIELD_VALUES = {
    "gender": (["Male", "Female"], ["male", "Male ", "", "null", "Ｍale", "🏋"]),
    "age": ([10, 30, 90], [9, 91, -(2**63)]),
    "height_m": ([0.51, 1.7], [0.5, 2.5, 0.0, 1e-200, NAN, -INF]),
    "weight_kg": (
        [69.5, 70.0, 70.25, 70.5, 70.51, 71.0, 71.6, 249.99],
        [20.0, 250.0, NAN, INF],
    ),
    "fat_pct": ([0.0, -0.0, 20.1, 20.4, 20.41, 20.7, 21.05, 60.0], [-0.01, 60.01, NAN]),
    "bmi": ([0.01, 18.49, 18.5, 25.0, 29.5, 30.0, 99.99], [0.0, 100.0, NAN, INF]),
    "max_bpm": ([60, 180, 250], [59, 251]),
    "avg_bpm": ([40, 119, 120, 149, 150, 220], [39, 221]),
    "resting_bpm": ([30, 61, 120], [29, 121]),
    "duration_hours": ([0.005, 0.335, 1.005, 1.15, 5.0], [0.0, 5.01, NAN]),
    "calories": (
        [0.0, 0.01, 1.005, 2.675, 500.0, 500.0, 500.0, 512.35, 2e6],
        [-0.01, NAN, INF],
    ),
    "water_liters": ([0.0, 2.345, 10.0], [-0.1, 10.1, NAN]),
    "days_per_week": ([0, 3, 7], [-1, 8]),
    "workout_type": (
        ["Cardio", "HIIT", "Strength", "Yoga", 'é, "x"'],
        ["yoga", " Yoga", "x" * 9000],
    ),
    "workout_type_id": ([1, 1, 2, 3, 4, 7], [0, 99]),
    "experience_id": ([1, 2, 3], [0, 4]),
    "bmi_category_id": ([1, 2, 3, 4], [5]),
    "member_id": ([7] * 60 + list(range(-1, 120)), [500, 2**62]),
    "date_key": (
        [
            date(2025, 1, 1) + timedelta(n)
            for n in (0, 4, 5, 19, 34, 58, 59, 180, 272, 273, 364)
        ],
        [date(2024, 12, 4), date(2024, 12, 5), date(2024, 12, 31), date(2026, 1, 1)],
    ),
}
PROFILE_COLUMNS = ["gender", "age", "height_m", "weight_kg", "fat_pct", "bmi"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def sample_values(
        columns, invalid_rate: float = 0.0, null_rate: float = 0.0
    ) -> dict:
        return {
            c: (
                None
                if rng.random() < null_rate
                else rng.choice(FIELD_VALUES[c][rng.random() < invalid_rate])
            )
            for c in columns
        }

    def make_extract_record(row_id: int) -> dict:
        profile = hot_profile if rng.random() < 1 / 3 else {}
        return {
            "row_id": row_id,
            **sample_values(RAW_SESSIONS_SCHEMA.names[1:], 0.02, 0.01),
            **profile,
        }

    def make_feed_record(feed_id: int) -> dict:
        content = sample_values(SESSION_CONTENT_COLUMNS, 0.015, 0.005)
        sent_date = (content["date_key"] or date(2025, 8, 1)) + timedelta(
            rng.choice([-1, 3, 4])
        )
        return {
            "feed_id": feed_id,
            "batch_id": rng.choice([1, rng.randrange(90), rng.randrange(90)]),
            "sent_at": datetime(
                sent_date.year, sent_date.month, sent_date.day, rng.choice([0, 23])
            ),
            "session_id": rng.choice([None, None, None, 5, rng.randrange(-9, 60)]),
            **content,
        }

    hot_profile = sample_values(PROFILE_COLUMNS)
    sessions = [
        sample_values(SESSION_CONTENT_COLUMNS[:5], 0.04)
        | sample_values(SESSION_CONTENT_COLUMNS[5:])
        for _ in range(900)
    ]
    sessions += rng.choices(sessions[:10], k=60)
    extract_rows = [
        make_extract_record(row_id) for row_id in [*range(-2, 800), 2**63 - 1, -(2**63)]
    ]
    feed_rows = [make_feed_record(feed_id) for feed_id in range(600)]
    seed_rows = build_seed_rows()
    return {
        "dim_gym": [*seed_rows["dim_gym"], (11, "gym 01", "a, b"), (12, "Gym 01 ", "")],
        "dim_workout_type": [
            *seed_rows["dim_workout_type"],
            (7, 'é, "x"'),
            (8, "Never done"),
        ],
        "bridge_gym_workout": [
            *(pair for pair in seed_rows["bridge_gym_workout"] if pair[0] != 4),
            *[(1, 7), (1, 8), (11, 1), (12, 1), (8, 2)],
        ],
        "dim_bmi_category": [
            (4, "Underweight", 0.0, 18.5),
            (3, "Normal", 18.5, 25.0),
            (2, "Overweight", 25.0, 29.0),
            (1, "Obese", 30.0, 100.0),
        ],
        "dim_member": [
            {
                "member_id": i,
                "gym_id": rng.choice([0, 1, 1, 2, 4, 8, 11]),
                **sample_values(PROFILE_COLUMNS),
            }
            | (hot_profile if i % 3 == 0 else {})
            | ({"gym_id": 1} if i in (1, 7) else {})
            for i in range(-1, 300)
        ],
        "fact_session": [
            {"session_id": i - 3, **content} for i, content in enumerate(sessions)
        ],
        "raw_sessions": [
            *extract_rows,
            *rng.sample(extract_rows, 50),
            *[extract_rows[40]] * 400,
        ],
        "session_feed": [*feed_rows, *rng.sample(feed_rows, 50), *[feed_rows[3]] * 300],
        "extract_lines": _generate_csv_lines(
            rng, [make_extract_record(rng.randrange(400)) for _ in range(500)]
        ),
        "draft_bmi_bands": [
            (1, "a", "low", -5.0, 18.5),
            (2, "a", "low", 18.0, 30.0),
            (3, "a", None, 30.0, None),
            (4, "a", None, None, 20.0),
            (5, "b", "low", 25.0, 25.0),
            (6, "b", "inverted", 30.0, 10.0),
            (7, "b", "no top", 10.0, NAN),
            (8, "b", "no bottom", NAN, 50.0),
            (9, "b", "everything", -INF, INF),
            (10, "b", "beyond", 150.0, None),
        ],
    }


def _generate_csv_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    """Serialize the records as CSV lines, deliberately corrupting some of them."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        should_quote = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    corruptions = [
        lambda line: line + ",",
        lambda line: line[: len(line) // 2],
        lambda line: line.replace(",", ";"),
        lambda line: " " + line,
        lambda line: "9" * 19 + line[line.index(",") :],
        lambda line: line[line.index(",") :],
        lambda line: "  ",
        lambda line: "",
    ]
    header = ",".join(RAW_SESSIONS_SCHEMA.names)
    lines_by_file = {
        f"file {i}.csv": ["\N{BYTE ORDER MARK}" + header] for i in range(41)
    }
    for record in records:
        line = ",".join(
            format_field(record[name]) for name in RAW_SESSIONS_SCHEMA.names
        )
        lines = lines_by_file[
            f"file {rng.choice([0, rng.randrange(40), rng.randrange(40)])}.csv"
        ]
        lines.append(rng.choice(corruptions)(line) if rng.random() < 0.06 else line)
    numbered_lines = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]
