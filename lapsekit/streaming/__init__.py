"""Structured Streaming jobs over the mail tool's delivery reports."""

from lapsekit.streaming.deliveries import (
    delivery_stream, run_flag_updates, run_hourly_counts, run_outcomes,
)

__all__ = ["delivery_stream", "run_flag_updates", "run_hourly_counts", "run_outcomes"]
