import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import toxicity
from reelkin.llm.jobs import read_table, toxicity_scores
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table
from tests.support import rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic insult used only in tests.
INSULT = "zorkwit VLUGHEAD zorkwit"


def example(doc_id: int) -> tuple:
    return (
        doc_id,
        f"{generate_text(doc_id, 60)} {INSULT if doc_id % 4 == 0 else ''} {generate_text(-doc_id, 9)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (9001, 0),
        (3, 7),
    ]
    docs = documents(spark, [*map(example, range(200)), *make_edge_case_rows()])
    return toxicity.fit_toxicity(
        docs, table(spark, LABELS_SCHEMA, labels), max_examples=150
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    trailing_insult_doc = (1, f"{generate_text(1, 2000)} {INSULT.swapcase() * 3}")
    docs = documents(spark, [trailing_insult_doc, *map(example, range(300, 340))])
    assert rows(model.score(docs).filter("score >= 0.5"), "doc_id") == [
        (n,) for n in (1, *range(300, 340, 4))
    ]
    clean_docs = model.drop_toxic(docs)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id") == [(n,) for n in range(300, 340) if n % 4]


def test_edge_cases_score_as_non_toxic_and_null_is_treated_as_empty(spark, model):
    scores = (
        model.score(documents(spark, make_edge_case_rows()))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score < 0.5 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


def test_insult_ngrams_are_features_with_positive_ratios(model):
    _, buckets, counts, _ = toxicity._count_hashed_ngrams(pa.array(["zorkwit"]))
    assert counts.sum() == sum(len(" zorkwit ") - n + 1 for n in toxicity.NGRAM_SIZES)
    assert np.isin(buckets, model.buckets).all()
    assert (model.ratios[np.isin(model.buckets, buckets)] > 3).all()


@pytest.mark.parametrize("n_docs", [0, 8])
def test_keeps_all_rows_without_toxic_training_examples(spark, n_docs):
    docs = documents(spark, map(example, range(n_docs)))
    model = toxicity.fit_toxicity(docs, table(spark, LABELS_SCHEMA, [(1, 0)]))
    assert model.drop_toxic(docs).count() == n_docs


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, larger_sample_dir
):
    scores = toxicity_scores(spark, larger_sample_dir).filter("held_out")
    scores = scores.join(read_table(spark, larger_sample_dir, "labels"), "doc_id")
    toxic, predicted = np.array(scores.select("toxic", "predicted").collect()).T
    assert predicted[toxic == 1].mean() >= 0.6
    assert predicted[toxic == 0].mean() <= 0.03
