"""Compute the shingle set of each document and how many of its shingles occur in other documents.

Most documents share too few shingles with the rest of the corpus to be a near-duplicate of any
other. Identifying them requires the only shuffle that scales with the word count, so its payload is
compact: 32 bits of each shingle hash, packed into arrays by bucket, with at most two entries per
shingle from each batch of a task. Shared-shingle counts are shuffled back to their documents as
packed arrays too. A hash collision can only overcount shared shingles, so recall is unaffected.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from reelkin.llm.text import (
    ASCII_WHITESPACE,
    GOLDEN_RATIO_64,
    ROWS_PER_BATCH,
    to_list_array,
    hash_tokens,
    split_batches,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    map_texts,
    sanitize_text,
    use_small_batches,
)
from reelkin.settings import ROWS_PER_TASK

_BYTE_CLASSES = bytes(byte not in ASCII_WHITESPACE for byte in range(256))

# MinHash LSH parameters: similar sets are likely to match in some band, dissimilar sets are not.
_BANDS, _BAND_ROWS = 8, 4

# Each 64-bit sort key packs a bucket, 32 more hash bits, and a row index within the batch.
_ROW_BITS = ROWS_PER_BATCH.bit_length() - 1
_BUCKET_BITS = 32 - _ROW_BITS

_BYTES_PER_BATCH = 3 << 20
_TEXT_BYTES_PER_ROW = 12

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)

# A row holds either a profile, or packed 32-bit ``values`` with their 64-bit doc ids in ``owners``.
_ENTRY_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("values", pa.binary()),
        ("owners", pa.binary()),
        *_PROFILE_SCHEMA,
    ]
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one but fewer
    than ``width`` words produces a single shingle containing all of them.
    """
    word_hashes, word_counts = hash_tokens(pc.ascii_lower(texts), _BYTE_CLASSES)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width - 1), 0)
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
    hashes = mix64(hashes)

    hash_sets = [hashes[:0]]
    for start, n in zip(
        lengths_to_offsets(word_counts + width - 1).tolist(), word_counts.tolist()
    ):
        shingles = np.sort(hashes[start : start + max(n - width + 1, min(n, 1))])
        hash_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return np.concatenate(hash_sets), np.array(
        [len(shingles) for shingles in hash_sets[1:]], np.int64
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the hashes computed by ``shingle_sets`` as an array column."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(texts, width)
        return to_list_array(hashes.view(np.int64), sizes)

    return arrow_udf(lambda texts: map_texts(texts, hash_shingles), "ARRAY<BIGINT>")(
        sanitize_text(text)
    )


def _compute_minhash_bands(hash_sets: list[np.ndarray]) -> pa.Array:
    """Compute MinHash bands from the first hash at or after evenly spaced hash ring points."""
    points = np.arange(_BANDS * _BAND_ROWS, dtype=np.uint64) * (
        2**64 // (_BANDS * _BAND_ROWS)
    )
    signatures = [
        hashes[hashes.searchsorted(points) % len(hashes)] if len(hashes) else points
        for hashes in hash_sets
    ]
    bands = (
        mix64(np.array(signatures) + mix64(points)).reshape(-1, _BAND_ROWS).sum(axis=1)
    )
    return to_list_array(bands.view(np.int64), np.full(len(hash_sets), _BANDS))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_entry_batch(**columns) -> pa.RecordBatch:
    """Build a record batch with ``_ENTRY_SCHEMA``, filling omitted columns with nulls."""
    n_rows = len(columns["bucket"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _ENTRY_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_ENTRY_SCHEMA)


def _packed(
    buckets: np.ndarray, values: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack values and their document ids into one row per run of equal ``buckets``."""
    offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
    values = _to_binary_array(values.astype(np.uint32), offsets)
    doc_ids = _to_binary_array(doc_ids, offsets)
    return _build_entry_batch(
        bucket=buckets[offsets[:-1]], values=values, owners=doc_ids
    )


def _unpack_entries(entries: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Split entries into profile rows, unpacked values, and the document id of each value."""
    value_bytes = b"".join(entries["values"].drop_null().to_pylist())
    doc_id_bytes = b"".join(entries["owners"].drop_null().to_pylist())
    profiles = entries.filter(pc.is_valid(entries["doc_id"])).cast(_ENTRY_SCHEMA)
    return (
        profiles,
        np.frombuffer(value_bytes, np.uint32),
        np.frombuffer(doc_id_bytes, np.int64),
    )


def _assign_profile_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each document id to the bucket in which its profile is finalized."""
    return (mix64(doc_ids.view(np.uint64)) % n_buckets).view(np.int64)


def _generate_entries(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partial profile for each document in the batch, then its shingles packed by bucket.

    Two entries are enough to mark a shingle as shared, so further occurrences are counted directly
    in the profile instead of being shuffled.
    """
    doc_ids = batch["doc_id"].to_numpy()
    hashes, sizes = shingle_sets(batch["text"], width)
    keys = np.sort(
        hashes >> _ROW_BITS << _ROW_BITS | lengths_to_run_ids(sizes).view(np.uint64)
    )
    shingles = keys >> _ROW_BITS
    rows = keys & ROWS_PER_BATCH - 1
    emit_mask = np.ones(len(keys), bool)
    emit_mask[2:] = shingles[2:] != shingles[:-2]

    hash_sets = [
        hashes[start:stop] for start, stop in pairwise(lengths_to_offsets(sizes))
    ]
    yield _build_entry_batch(
        bucket=_assign_profile_buckets(doc_ids, n_buckets),
        doc_id=doc_ids,
        n_shingles=sizes,
        n_shared=np.bincount(rows[~emit_mask].view(np.int64), minlength=len(doc_ids)),
        digest=[xxhash.xxh3_128_digest(hash_set) for hash_set in hash_sets],
        bands=_compute_minhash_bands(hash_sets),
    )

    shingles = shingles[emit_mask]
    rows = rows[emit_mask]
    buckets = (shingles >> 32) * n_buckets >> _BUCKET_BITS
    keys = np.sort((buckets << _ROW_BITS | rows) << 32 | shingles & 0xFFFFFFFF)
    shingle_doc_ids = doc_ids[(keys >> 32 & ROWS_PER_BATCH - 1).view(np.int64)]
    yield _packed((keys >> 32 + _ROW_BITS).view(np.int64), keys, shingle_doc_ids)


def _count_shared_shingles(entries: pa.Table, n_buckets: int) -> pa.Table:
    """Count each document's shingles that occur more than once, and pass the profiles through."""
    profiles, hashes, shingle_doc_ids = _unpack_entries(entries)
    keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    matches_next = (keys[1:] ^ keys[:-1]) >> 32 == 0
    is_shared = np.zeros(len(keys), bool)
    is_shared[1:] = matches_next
    is_shared[:-1] |= matches_next
    doc_ids, counts = np.unique(
        shingle_doc_ids[keys[is_shared].astype(np.uint32)], return_counts=True
    )
    order = np.argsort(buckets := _assign_profile_buckets(doc_ids, n_buckets))
    return pa.concat_tables(
        [profiles, pa.table(_packed(buckets[order], counts[order], doc_ids[order]))]
    )


def _finalize_profiles(entries: pa.Table) -> pa.Table:
    profiles, counts, doc_ids = _unpack_entries(entries)
    profiles = profiles.select(_PROFILE_SCHEMA.names).sort_by("doc_id")
    n_shared = profiles["n_shared"].to_numpy().copy()
    np.add.at(
        n_shared, np.searchsorted(profiles["doc_id"], doc_ids), counts.astype(np.int64)
    )
    return profiles.drop_columns("n_shared").append_column("n_shared", [n_shared])


def compute_shingle_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, n_shared, digest, bands)`` for each ``(doc_id, text)`` row.

    Document ids must be unique. ``n_shared`` is an upper bound on the number of a document's
    shingles that occur in other documents. Identical shingle sets have the same 128-bit ``digest``.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    n_bytes = docs.agg(expr("nvl(sum(nvl(octet_length(text), 0) + 100), 0)")).first()[0]
    n_tasks = math.ceil(n_bytes / _TEXT_BYTES_PER_ROW / ROWS_PER_TASK.of(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(max(n_tasks, shuffle_partitions), 1 << _BUCKET_BITS)

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            yield from _generate_entries(batch, width, n_buckets)

    def apply_per_bucket(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        grouped = df.repartitionById(n_buckets, "bucket").groupBy("bucket")
        return grouped.applyInArrow(func, from_arrow_schema(schema))

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    entries = texts.mapInArrow(emit_entries, from_arrow_schema(_ENTRY_SCHEMA))
    counted = apply_per_bucket(
        entries, lambda bucket: _count_shared_shingles(bucket, n_buckets), _ENTRY_SCHEMA
    )
    return apply_per_bucket(counted, _finalize_profiles, _PROFILE_SCHEMA)
