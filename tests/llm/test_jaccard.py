import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import overlaps
from reelkin.llm.jaccard import drop_near_duplicates, jaccard_components
from reelkin.llm.jobs import similar_documents
from reelkin.llm.jobs_sql import SIMILAR_DOCUMENTS
from reelkin.llm.shingles import compute_shingle_profiles
from reelkin.settings import ROWS_PER_TASK
from tests.llm.corpora import (
    documents,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import TIGHT_LIMITS, assert_same_rows, configured, measured, rows

TOKENS = st.integers(0, 3) | st.integers(0, 60)


def brute_force_matches(sets: dict[int, set], threshold: Fraction) -> list[tuple]:
    neighbors = {
        i: [
            j
            for j, b in sets.items()
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in sets.items()
    }
    component_ids = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (i, len(sets[i]), component_ids[i], len(neighbors[i])) for i in sorted(sets)
    ]


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def make_edge_case_corpus() -> dict[int, str]:
    """Build a corpus of near and exact duplicates, sliding windows, boilerplate and short texts."""
    rng, texts = random.Random(0), []
    base_words = generate_text(1, 70).split()
    chain_words = generate_text(2, 200).split()
    footer = generate_text(3, 40)
    for n in range(90):
        edits = {rng.randrange(70): generate_text(n, 1) for _ in range(n % 3)}
        texts.append(
            " ".join(
                edits.get(position, word) for position, word in enumerate(base_words)
            )
        )
    texts += [
        " ".join(chain_words[start : start + 50])
        for start in range(0, 150, 3)
        if start != 60
    ]
    texts += [f"{generate_text(100 + n, n % 12)}\n{footer}" for n in range(60)]
    texts += [generate_text(200 + n % 20, 60) for n in range(30)]
    texts += ["A b", "a\tB", "a b c", "É", "é", "", None, "x " * 50, "x " * 9]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "limits"),
    [
        (5, "0.8", {}),
        (4, "0.85", TIGHT_LIMITS | {ROWS_PER_TASK.key: 8000}),
        (2, "0.5", {}),
    ],
    ids=["usual", "split", "loose"],
)
def test_components_and_link_counts_match_brute_force(spark, width, threshold, limits):
    texts = make_edge_case_corpus()
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    with configured(spark, limits):
        docs = documents(spark, texts.items())
        actual = rows(jaccard_components(docs, width=width, threshold=float(threshold)))
    assert actual == brute_force_matches(sets, Fraction(threshold))


def make_near_duplicates(words: list[str], n_copies: int, max_edits: int) -> list[str]:
    rng, texts = random.Random(n_copies), []
    for n in range(n_copies):
        edits = {
            rng.randrange(len(words)): f"edit{n}" for _ in range(1 + n % max_edits)
        }
        texts.append(
            " ".join(edits.get(position, word) for position, word in enumerate(words))
        )
    return texts


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS], ids=["broadcast", "split"])
def test_components_are_exact_without_link_counts(spark, limits):
    """Check three near-duplicate clusters with outliers.

    A chain of individual texts connects two of them; the third is just below the threshold.
    """
    words = generate_text(4, 130).split()
    texts = [" ".join(words[start : start + 90]) for start in range(0, 17, 4)]
    for start in (0, 16, 34):
        texts += make_near_duplicates(words[start : start + 90], 70 + start, 3)
    texts = make_edge_case_corpus() | dict(enumerate(texts))
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    with configured(spark, limits | {ROWS_PER_TASK.key: 8000}):
        actual = rows(
            jaccard_components(documents(spark, texts.items()), count_links=False)
        )
    assert actual == [row[:3] for row in brute_force_matches(sets, Fraction(4, 5))]


def count_shuffled_rows(
    spark, texts: list[str], n_components: int, count_links: bool
) -> int:
    with configured(spark, {ROWS_PER_TASK.key: 8000}), measured(spark) as metrics:
        components = jaccard_components(
            documents(spark, enumerate(texts)), count_links=count_links
        )
        assert components.filter("doc_id = component_id").count() == n_components
    return metrics["shuffled"]


def test_shuffle_scales_linearly_with_near_duplicate_cluster_size(spark):
    words = generate_text(5, 120).split()
    small, large = (
        count_shuffled_rows(spark, make_near_duplicates(words, n, 1), 1, False)
        for n in (300, 1200)
    )
    assert large <= 5 * small


def test_templated_pages_below_threshold_are_not_paired(spark):
    pages = [
        f"{generate_text(6, 104)} {generate_text(1000 + n, 16)} page{n}"
        for n in range(1200)
    ]
    small, large = (count_shuffled_rows(spark, pages[:n], n, True) for n in (300, 1200))
    assert large <= 5 * small


def to_arrow_table(sets: dict[int, set]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "copies": 1,
                "n_shingles": len(tokens),
                "tokens": list(tokens),
            }
            for doc_id, tokens in sets.items()
        ]
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.sets(TOKENS, min_size=1, max_size=4), min_size=40))
def test_group_links_match_brute_force_for_rare_and_common_tokens(token_sets):
    sets = dict(enumerate(token_sets))
    threshold = Fraction(1, 2)
    group = to_arrow_table(sets)
    actual = overlaps.links(group, group, threshold).to_pylist()
    expected = [
        (i, component_id, n)
        for i, _, component_id, n in brute_force_matches(sets, threshold)
        if n
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_only_queries_with_enough_tokens_in_the_union_qualify():
    queries = to_arrow_table({1: {1, 2, 3, 4, 9}, 2: {1, 2, 3, 8, 9}, 3: {99}})
    qualified = overlaps.qualifying(
        queries, to_arrow_table({0: {1, 2, 3, 4, 5}}), Fraction(4, 5)
    )
    assert qualified["doc_id"].to_pylist() == [1]


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    long_text = generate_text(9005, 40_000)
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (9500, long_text[: len(long_text) * 9 // 10]),
            (9501, long_text[:9000]),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        None,
        None,
        *range(9001, 9009),
        9501,
    ]


def test_empty_corpus_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    expected = run_duckdb_query(larger_sample_dir, "documents", SIMILAR_DOCUMENTS)
    assert_same_rows(similar_documents(spark, larger_sample_dir), expected)


def test_shingles_and_their_counts_are_each_shuffled_once(spark, capsys):
    compute_shingle_profiles(documents(spark, [(1, "a b")]), 5).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
