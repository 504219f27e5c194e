"""Pack tokenized documents into few fixed-capacity sequences, splitting only oversized documents.

Pieces are counted by length, ``patterns`` turns that histogram into a packing plan, and each piece
looks up its placement in the plan by its index. The packing is therefore global, although each
task sees only its own pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelkin.llm.patterns import PackingPlan
from reelkin.llm.rows import materialize_with_row_ids, unwrap_rows
from reelkin.llm.text import (
    split_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_in_runs,
    sanitize_text,
)
from reelkin.llm.tokenizer import ID_BYTES, broadcast_encoder
from reelkin.plans.parallel import share
from reelkin.plans.ranking import add_row_index
from reelkin.plans.scratch import materialize, scratch_scope
from reelkin.plans.skew import hash_join

DEFAULT_SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and return ``(doc_id, piece, start, length, ids)``.

    ``ids`` holds little-endian unsigned 32-bit integers. A document longer than ``capacity`` is
    split into full pieces, with the remainder first; ``start`` is the piece's token offset in the
    document. A null or empty text yields only ``end_id``. Every row counts as a document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = [
                get_encoder()(text) + end_bytes for text in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded])
            n_pieces = -(-token_counts // capacity)
            rows = lengths_to_run_ids(n_pieces)
            piece_index = positions_in_runs(n_pieces)
            stop = token_counts[rows] - (n_pieces[rows] - 1 - piece_index) * capacity
            length = np.minimum(stop, capacity)
            byte_offsets = (lengths_to_offsets(length) * ID_BYTES).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(b"".join(encoded)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


def _compute_length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    return histogram


def pack_pieces(
    pieces: DataFrame, *, capacity: int = DEFAULT_SEQUENCE_LENGTH, seed: int = 42
) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in an
    order determined by ``seed``, and duplicate rows are placed separately. All input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    with scratch_scope() as keep:
        random_key = xxhash64(lit(seed), "doc_id", "piece")
        rows, n_rows = materialize_with_row_ids(
            pieces, length=col("length"), draw=random_key
        )
        get_plan = share(
            pieces.sparkSession,
            PackingPlan.of(_compute_length_histogram(rows, capacity)),
        )

        @arrow_udf("STRUCT<sequence_id: BIGINT, offset: BIGINT>")
        def lookup_placement(piece_indices: pa.Array) -> pa.Array:
            placements = get_plan().place(piece_indices.to_numpy())
            return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

        indexed, _ = add_row_index(
            rows.drop("row"), ["length", "draw", "row_id"], n_rows
        )
        placements = materialize(
            indexed.select("row_id", lookup_placement("position").alias("place"))
        )
        rows, placements = keep(rows), keep(placements)
    packed = hash_join(rows, placements, ["row_id"], n_rows)
    return unwrap_rows(
        packed, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
