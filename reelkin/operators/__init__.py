"""Recommender pipeline stages, implemented as DataFrame transformations."""
