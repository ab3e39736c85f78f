"""Engagement, subscription and traffic analytics for an audio streaming service, built on Apache Spark."""

from earshot.session import build_session
from earshot.settings import DateRange, Settings

__all__ = ["DateRange", "Settings", "build_session"]
