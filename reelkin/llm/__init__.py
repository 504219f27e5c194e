"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Functions and models used inside tasks are
pickled by value, so executors need the third-party dependencies installed but not ``reelkin``.
"""

from pyspark import cloudpickle

import reelkin

cloudpickle.register_pickle_by_value(reelkin)
