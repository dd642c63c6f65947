"""Structured Streaming jobs whose persisted results are independent of micro-batch boundaries."""

from tonewire.streaming import copies, mood, news, tweets

__all__ = ["copies", "mood", "news", "tweets"]
