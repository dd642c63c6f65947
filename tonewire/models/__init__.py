"""Machine learning jobs: sentiment models, clustering, concepts, topic models and word embeddings."""

from tonewire.models import sentiment, topics

__all__ = ["sentiment", "topics"]
