import numpy as np
import pytest

from reelkin.llm.jobs import quality_decisions, read_table
from reelkin.llm.quality import ImportanceModel, resample, resample_like_labelled
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table
from tests.support import rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def example(doc_id: int) -> tuple:
    """Build a document row, corrupting every fifth text in one of three ways."""
    words = generate_text(doc_id, 80).split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * 80),
    ]
    return doc_id, " ".join(words) if doc_id % 5 else corrupted_texts[doc_id % 3]


def test_drops_unlabelled_low_quality_text_and_keeps_clean_text(spark, either_plan):
    docs = documents(spark, map(example, range(300)))
    labels = [(n, int(n % 5 > 0)) for n in range(120)] + [(None, 0), (1, None)]
    resampled = resample_like_labelled(docs, table(spark, LABELS_SCHEMA, labels))
    clean_ids = [(n,) for n in range(300) if n % 5]
    assert rows(resampled.decisions().filter("keep"), "doc_id") == clean_ids
    assert rows(resampled.documents(), "doc_id") == clean_ids
    assert resampled.documents().columns == docs.columns


def test_resampling_follows_importance_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    model = ImportanceModel(np.full(16, np.log(3)), seed=1)
    resampled = resample(docs, model, 800).documents().collect()
    assert len(resampled) == 800
    assert np.mean([row.text == "word" for row in resampled]) == pytest.approx(
        3 / 4, abs=0.05
    )


def test_importance_weight_is_likelihood_ratio(spark):
    raw_docs = documents(
        spark, [(1, "good"), (2, "good"), (3, "bad"), (4, "good bad"), (5, None)]
    )
    model = ImportanceModel.fit(raw_docs, raw_docs.filter("doc_id < 3"), smoothing=1)
    good = np.log(3 / 2)
    bad = np.log(1 / (1 + 2 / 3))
    bigram = np.log(1 / (1 + 1 / 3))
    weights = [
        weight for _, weight in rows(model.weigh(raw_docs), "doc_id", "log_weight")
    ]
    assert weights == pytest.approx([good, good, bad, good + bad + bigram, 0], abs=1e-5)
    assert [resample(raw_docs, model, k).documents().count() for k in (0, 2, 9)] == [
        0,
        2,
        5,
    ]


@pytest.mark.parametrize(
    "given, label", [([], 1), (make_edge_case_rows(), 1), (make_edge_case_rows(), 0)]
)
def test_keeps_all_rows_when_a_label_class_is_missing(spark, given, label):
    resampled = resample_like_labelled(
        documents(spark, given), table(spark, LABELS_SCHEMA, [(9007, label)])
    )
    assert resampled.documents().count() == len(given)


def test_sample_decisions_agree_with_labels(spark, larger_sample_dir):
    labels = read_table(spark, larger_sample_dir, "labels")
    decisions = quality_decisions(spark, larger_sample_dir).join(labels, "doc_id")
    quality, is_kept = np.array(decisions.select("quality", "keep").collect()).T
    assert is_kept[quality == 1].mean() >= 0.99
    assert is_kept[quality == 0].mean() <= 0.1
