"""Structured Streaming job that keeps the star current as events arrive."""

from starmart.streaming.refresh import StarRefresh

__all__ = ["StarRefresh"]
