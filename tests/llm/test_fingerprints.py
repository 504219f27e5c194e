import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from reelkin.llm.fingerprints import (
    CHARACTER_PATTERN,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table


def compute_similarities(spark, pairs: list[tuple], **options) -> list[float]:
    pairs_df = table(spark, "a STRING, b STRING", pairs)
    similarities_df = pairs_df.select(
        fingerprint_similarity(fingerprint("a", **options), fingerprint("b", **options))
    )
    return [value for (value,) in similarities_df.collect()]


def compute_match_probability(text_a: str, text_b: str, k: int) -> float:
    """Return the fraction of occurrence-numbered k-mer pairs found in both texts in the same order."""

    def index_kmers(text: str) -> dict:
        counts, positions = Counter(), {}
        for pos in range(len(text)):
            counts[text[pos : pos + k]] += 1
            positions[text[pos : pos + k], counts[text[pos : pos + k]]] = pos
        return positions

    a, b = index_kmers(text_a), index_kmers(text_b)
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return 2 * n_concordant / len(a | b) / (len(a | b) - 1)


@pytest.mark.parametrize("length", [12, 300])
def test_slot_match_rate_approximates_theoretical_probability(spark, length):
    rng, pairs = random.Random(length), []
    for _ in range(60):
        text = "".join(rng.choices("abcdefghijkl", k=length))
        offset = rng.randrange(length)
        pairs.append(
            (
                text + text[: length // 3],
                text[offset:] + text[:offset] + text[: length // 4],
            )
        )
    expected = sum(compute_match_probability(*pair, k=3) for pair in pairs) / len(pairs)
    actual = compute_similarities(spark, pairs, k=3, symbol=CHARACTER_PATTERN)
    assert sum(actual) / len(actual) == pytest.approx(expected, abs=0.04)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    sentences = [generate_text(n, 40) + ". " for n in range(40)]
    text = "".join(sentences)
    variants = [
        text,
        "".join(sentences[2:]),
        "".join(sentences[::-1]),
        text * 4,
        generate_text(99, 1600),
    ]
    identical, shortened, reordered, repeated, unrelated = compute_similarities(
        spark, [(text, x) for x in variants]
    )
    assert identical == 1 > shortened > 0.75
    assert max(reordered, repeated) < 0.25
    assert unrelated < 0.05


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a"),
        (2, "A"),
        (3, "a "),
        (4, "日本語の文"),
        (5, "日本語の本"),
    ]
    actual = documents(spark, rows).select("text", fingerprint("text")).collect()
    assert {len(value) for _, value in actual} == {256}
    texts = {text or "" for text, _ in actual}
    assert len({(text or "", value) for text, value in actual}) == len(texts)
    assert len({value for _, value in actual}) == len(texts)
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_slots_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        fingerprint(lit(""), slots=48)
