"""Streaming jobs. Each run processes the files that arrived since the last run with the same ``output_dir``."""

from scrubline.streaming.cafe import (
    stream_cafe_clean,
    stream_cafe_monthly_revenue,
    stream_csv_file_audit,
    stream_order_changes,
)
from scrubline.streaming.postings import (
    stream_postings_clean,
    stream_postings_dedupe,
    stream_postings_quality,
    stream_vacancy_episodes,
)

__all__ = [
    "stream_cafe_clean",
    "stream_cafe_monthly_revenue",
    "stream_csv_file_audit",
    "stream_order_changes",
    "stream_postings_clean",
    "stream_postings_dedupe",
    "stream_postings_quality",
    "stream_vacancy_episodes",
]
