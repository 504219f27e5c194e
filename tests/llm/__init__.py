"""Tests of the corpus operators using brute-force results, round trips and held-out accuracy."""
