import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import text
from reelkin.llm.shingles import shingle_sets
from reelkin.llm.tokenizer import Encoder
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = [*"aBéß字'.7 \n\t\xa0\x1c\x00", "'s", "  "]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "longerthaneight", "<|endoftext|>"]) | st.text()
).map("".join)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    reference.encode_special_tokens = True

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def assert_same_ids(sample):
        ids = reference.encode(sample, add_special_tokens=False).ids
        assert encoder(sample) == struct.pack(f"<{len(ids)}I", *ids)

    assert_same_ids()


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(texts, width):
    def compute_shingles(sample: str) -> set:
        words = [word.encode().lower() for word in split_words(sample)]
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    texts = [*texts, " ".join(texts)]
    hashes, sizes = shingle_sets(pa.array(texts), width)
    hash_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    assert sizes.tolist() == [len(compute_shingles(sample)) for sample in texts]
    for sample, hash_set in zip(texts, hash_sets):
        assert len(hash_set & hash_sets[-1]) == len(
            compute_shingles(sample) & compute_shingles(texts[-1])
        )


def test_batches_cover_all_rows_within_size_limit():
    texts = pa.array([""] * 10_000 + ["x" * 500_000] + ["y" * 1000] * 1000)
    batches = text.batch_slices(texts)
    assert [row for batch in batches for row in range(batch.start, batch.stop)] == list(
        range(11_001)
    )
    assert max(batch.stop - batch.start for batch in batches) <= text.ROWS_PER_BATCH


def test_word_cache_is_cleared_when_full():
    cache = text.WordCache(str.encode, 1000)
    words = [str(n % 50) for n in range(200)]
    assert cache.joined(words) == "".join(words).encode()
    assert len(cache) < 10
