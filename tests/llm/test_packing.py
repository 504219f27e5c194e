import math
import os
import struct
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm.jobs import packed_pieces, read_table
from reelkin.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from reelkin.llm.patterns import (
    PackingPlan,
    best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
)
from reelkin.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table


def compute_expected_pieces(docs: list, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    pieces = Counter()
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(sorted(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(stop - capacity, 0) : stop]
            packed = struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
            pieces[
                doc_id, piece, stop - len(piece_tokens), len(piece_tokens), packed
            ] += 1
    return pieces


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Check ``(sequence_id, offset, length)`` rows for gaps and overflow, and count sequences."""
    n_sequences = 0
    for _, pieces in groupby(sorted(placements), lambda placement: placement[0]):
        next_offset, n_sequences = 0, n_sequences + 1
        for _, offset, length in pieces:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity
    return n_sequences


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=40))
def test_any_histogram_is_fully_packed_with_near_best_fit_efficiency(counts):
    histogram = np.array([0, *counts])
    plan = PackingPlan.of(histogram)
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    placements = zip(*plan.place(np.arange(len(lengths))), lengths)
    assert validate_and_count_sequences(placements, len(counts)) == plan.n_sequences
    assert (
        plan.n_sequences
        <= 1.25 * sum(count for count, _ in best_fit_decreasing([0, *counts])) + 1
    )


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    patterns = enumerate_full_patterns(histogram)
    assert patterns.T.tolist() == [[4, 3, 3]]
    assert fit_pattern_counts(patterns, histogram) == pytest.approx([600])
    assert PackingPlan.of(histogram).n_sequences == 600
    assert sum(count for count, _ in best_fit_decreasing(histogram.tolist())) == 700


def test_sequences_contain_each_token_exactly_once_on_edge_cases(spark, either_plan):
    input_rows = (
        make_edge_case_rows()
        + [(n, generate_text(n, n)) for n in range(80)]
        + [(80, "same")] * 40
    )
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, input_rows), capacity=256), capacity=256
    )
    pieces = packed.collect()
    assert Counter(tuple(row[:5]) for row in pieces) == compute_expected_pieces(
        input_rows, 256
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert (
        validate_and_count_sequences(placements, 256)
        <= math.ceil(sum(row.length for row in pieces) / 256) + 1
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id BIGINT, piece INT, length BIGINT, offset STRING, row_id STRING"
    (packed,) = pack_pieces(table(spark, schema, [(1, 0, 5, "old", "mine")])).collect()
    assert (packed.offset, packed.row_id, packed.sequence_id) == (0, "mine", 0)
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, schema, [(1, 0, 9), (2, 0, None)]), capacity=8)


def test_sample_is_packed_close_to_lower_bound(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = compute_expected_pieces(
        read_table(spark, sample_dir, "documents").collect(), 2048
    )
    assert sorted(row[:5] for row in pieces) == sorted(
        (*x[:4], zlib.crc32(x[4])) for x in expected
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert (
        validate_and_count_sequences(placements, 2048)
        <= math.ceil(sum(row.length for row in pieces) / 2048) + 1
    )
