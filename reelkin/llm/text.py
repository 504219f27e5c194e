"""Utilities for processing batches of text inside a Spark task with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

ASCII_WHITESPACE = b" \t\n\v\f\r"

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ROWS_PER_BATCH = 1 << 12
_BYTES_PER_STEP = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 1 << 22

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CACHE_ENTRY_BYTES = 130


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    The default is sixteen times larger, and both the JVM and the Python worker hold several buffers
    of that size.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BYTES_PER_BATCH)


def batch_slices(texts: pa.Array, target_bytes: int = _BYTES_PER_STEP) -> list[slice]:
    """Return slices of at most ``ROWS_PER_BATCH`` rows and ``target_bytes`` plus one text each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + target_bytes // ROWS_PER_BATCH
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BYTES_PER_STEP
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``batch_slices`` to their ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in batch_slices(batch["text"], target_bytes)
            if len(batch)
        )


def map_texts(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func``, which returns one value per text, in batches and concatenate the results."""
    return pa.concat_arrays([func(texts[rows]) for rows in batch_slices(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ values >> np.uint64(29)) * multiplier
    return values ^ values >> np.uint64(32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def hash_tokens(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens in order, and the token count of each text.

    ``byte_classes`` maps each byte value to a class. A token is a maximal run of bytes of the same
    nonzero class. The space character must map to class 0.
    """
    data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    token_runs = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - boundaries[token_runs]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, n_extra_chunks)
    chunk_offsets = 8 * (positions_in_runs(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        token_idx,
        hash_chunks(
            starts[token_idx] + chunk_offsets, lengths[token_idx] - chunk_offsets
        ),
    )

    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_starts))


class WordCache(dict):
    """Memoize a function from words to bytes, clearing the cache once it exceeds ``max_bytes``.

    The function should not reference the object that owns the cache, or the reference cycle will
    keep both alive after their last use.
    """

    def __init__(self, compute: Callable[[str], bytes], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, word: str) -> bytes:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[word] = self._compute(word)
        self._bytes += len(word) + len(value) + _CACHE_ENTRY_BYTES
        return value

    def joined(self, words: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))
