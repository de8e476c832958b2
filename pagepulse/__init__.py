"""Spark jobs that capture, store and analyse change events from multiple wikis."""

from pagepulse.session import build_session
from pagepulse.settings import Period, Thresholds

__all__ = ["Period", "Thresholds", "build_session"]
