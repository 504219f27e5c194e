"""Collaborative filtering for movie ratings, as Spark jobs."""

__version__ = "0.2.0"
