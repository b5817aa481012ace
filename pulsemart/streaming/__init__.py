"""Structured Streaming jobs that incrementally process new extract or feed files.

They use the same calling convention as the batch jobs. Rerunning a job with the same ``target``
resumes it.
"""

from pulsemart.streaming.records import (
    stream_extract_ingest,
    stream_session_upsert,
    stream_unoffered_alerts,
)
from pulsemart.streaming.summaries import (
    stream_daily_close,
    stream_gym_weekly_load,
    stream_member_kpis,
    stream_monthly_kpis,
    stream_top_sessions,
    stream_training_spells,
)

__all__ = [
    "stream_daily_close",
    "stream_extract_ingest",
    "stream_gym_weekly_load",
    "stream_member_kpis",
    "stream_monthly_kpis",
    "stream_session_upsert",
    "stream_top_sessions",
    "stream_training_spells",
    "stream_unoffered_alerts",
]
