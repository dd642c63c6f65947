"""Sentiment analysis and term relevance for tweets and news, built on Apache Spark."""

from tonewire import models, plans, streaming
from tonewire.archive import Archive
from tonewire.catalog import JOBS
from tonewire.operators.lexicon import Lexicon
from tonewire.operators.sentiment import Rules, score_posts
from tonewire.operators.watchlist import Watchlist

__all__ = [
    "JOBS",
    "Archive",
    "Lexicon",
    "Rules",
    "Watchlist",
    "models",
    "plans",
    "score_posts",
    "streaming",
]
