"""Structured Streaming jobs that incrementally update tables as new files arrive.

None of them uses a watermark, so late data is never dropped. Each job keeps its checkpoint and
tables in its own directory under ``output``, and resumes from that checkpoint when restarted with
the same ``output``.
"""

from marketloom.streaming.file_ingest import stream_order_file_ingest
from marketloom.streaming.order_state import (
    stream_current_orders,
    stream_overdue_alerts,
)
from marketloom.streaming.review_match import stream_delivery_review_match
from marketloom.streaming.sessions import stream_purchase_sessions
from marketloom.streaming.totals import (
    stream_category_revenue,
    stream_daily_funnel,
    stream_feed_quality,
)

__all__ = [
    "stream_category_revenue",
    "stream_current_orders",
    "stream_daily_funnel",
    "stream_delivery_review_match",
    "stream_feed_quality",
    "stream_order_file_ingest",
    "stream_overdue_alerts",
    "stream_purchase_sessions",
]
