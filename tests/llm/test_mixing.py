from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, transform

from reelkin.llm.jobs import source_mix
from reelkin.llm.mixing import cyclic_weights, mix_sources, permute_index
from tests.llm.corpora import documents, make_edge_case_rows, table, split_words
from tests.support import TIGHT_LIMITS, configured, rows

WEIGHTS = {"big": 1.0, "middle": 2.0, "small": 5.0, None: 1.0, "unwanted": 0.0}


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_valid_usage(usage: list, weights: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes, weights)
    for row in usage:
        epochs = row.target / max(row.source_size, 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size


def numbered_mix(spark):
    """Build a mix in which each word encodes its document ID and position."""
    sources = (
        ["big"] * 60 + ["middle"] * 20 + ["small"] * 3 + [None] * 9 + ["unwanted"] * 8
    )
    input_rows = [
        (n, "\n".join(f"{n}:{position}" for position in range(n % 47)), "en", source)
        for n, source in enumerate(sources)
    ]
    weights = table(spark, "source STRING, weight DOUBLE", WEIGHTS.items())
    return mix_sources(
        documents(spark, input_rows), weights, block_words=4, shard_blocks=100
    )


@pytest.fixture(scope="module")
def mix(spark):
    return numbered_mix(spark)


def test_source_word_counts_match_capped_targets(mix):
    assert_valid_usage(mix.usage().collect(), WEIGHTS)


def test_documents_and_blocks_contain_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(
        w for block in blocks for text in block.passages for w in split_words(text)
    )
    assert word_counts == Counter(
        w for row in mix.documents().collect() for w in split_words(row.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(dict(rows(mix.usage(), "doc_id", "taken")))
    assert sorted(block.slot_id for block in blocks) == list(range(len(blocks)))
    assert sum(block.n_words != 4 for block in blocks) <= 3 * 4


def test_each_shard_samples_sources_by_weight(mix):
    shard_sources = rows(mix.blocks(), "shard", "source")
    source_totals = Counter(source for _, source in shard_sources)
    counts = Counter(shard_sources)
    for source, total in source_totals.items():
        share = total / len(shard_sources)
        per_shard = np.array([counts[shard, source] for shard in range(4)])
        assert (
            abs(per_shard - 100 * share) < 4 * np.sqrt(100 * share * (1 - share))
        ).all()
        assert len(set(per_shard)) > 1


def test_rerun_with_large_data_plans_yields_same_blocks(spark, mix):
    columns = ["slot_id", "doc_ids", "passages"]
    expected = rows(mix.blocks(), *columns)
    with configured(spark, TIGHT_LIMITS | {"spark.reelkin.hotKeyRows": 4}):
        assert rows(numbered_mix(spark).blocks(), *columns) == expected


def test_large_text_span_join_repartitions_without_sorting(spark, mix, capsys):
    expected = rows(mix.documents(), "doc_id", "text")
    with configured(spark, TIGHT_LIMITS | {"spark.reelkin.rowsPerTask": 20}):
        mixed_docs = mix.documents()
        mixed_docs.explain()
        assert rows(mixed_docs, "doc_id", "text") == expected
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan
    assert "Sort" not in plan


def test_indices_are_permuted_differently_for_each_key(spark):
    cases = spark.range(1, 60).selectExpr("id AS n", "explode(array(1, 2)) AS key")
    order = transform(
        expr("sequence(0, n - 1)"), lambda i: permute_index(i, cases.n, cases.key)
    )
    orders = {(n, key): order for n, key, order in cases.select("*", order).collect()}
    assert all(sorted(order) == list(range(n)) for (n, _), order in orders.items())
    assert sorted(orders[59, 1]) != orders[59, 1] != orders[59, 2]


@pytest.mark.parametrize("given", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_usage_covers_every_edge_case_row(spark, given):
    docs = documents(spark, given)
    mix = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)))
    usage = mix.usage().collect()
    mixed_docs = mix.documents()
    assert sorted(row.size for row in usage) == sorted(
        len(split_words(row[1])) for row in given
    )
    assert mixed_docs.columns == docs.columns
    assert sum(len(split_words(row.text)) for row in mixed_docs.collect()) == sum(
        r.taken for r in usage
    )
    if given:
        assert_valid_usage(usage, {"books": 5, "web": 2, None: 1})


def test_sample_sources_are_assigned_weights_round_robin(spark, sample_dir):
    usage = source_mix(spark, sample_dir).collect()
    sources = sorted({row.source for row in usage})
    assert_valid_usage(
        usage, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
