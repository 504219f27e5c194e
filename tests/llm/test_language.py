import math

import pytest

from reelkin.llm.jobs import document_languages, read_table
from reelkin.llm.language import fit_language_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import rows


def predict_languages(spark, model, *texts: str | None) -> list[tuple]:
    predictions = model.identify(documents(spark, enumerate(texts)))
    return [row[1:] for row in rows(predictions, "doc_id", "lang_pred", "score")]


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    training_rows = [
        (1, "Tick tock tock, shared", "aa"),
        (2, "ticka ticko ticku ticki жук shared shared shared", "bb"),
        (3, "tock " * 50, None),
        (4, None, "cc"),
    ]
    model = fit_language_model(documents(spark, training_rows))
    assert model.languages == ("bb", "aa")
    known_word, shared_word, long_ngrams, unigram, no_match = predict_languages(
        spark, model, "TICK", "shared", "tocks", "qжq", "qqq"
    )
    assert known_word == ("aa", pytest.approx(1, abs=0.02))
    assert shared_word == ("bb", pytest.approx((3 / 8) / (3 / 8 + 1 / 4)))
    assert (long_ngrams[0], unigram[0], no_match) == ("aa", "bb", ("bb", 0.5))


def test_scores_full_text_and_respects_max_entries(spark):
    other_language = "zhy kry shch vol"
    training_rows = [
        (1, generate_text(1, 3000), "aa"),
        (2, generate_text(2, 3000, other_language), "bb"),
    ]
    model = fit_language_model(documents(spark, training_rows), max_entries=500)
    assert 0 < len(model.entries) <= 500
    mixed_text = (
        f"{generate_text(3, 20_000)} {generate_text(4, 50_000, other_language)}"
    )
    assert predict_languages(spark, model, mixed_text, generate_text(5, 9)) == [
        ("bb", 1),
        ("aa", 1),
    ]


def test_preserves_columns_and_marks_text_without_letters_undetermined(spark):
    docs = documents(spark, make_edge_case_rows())
    predictions = fit_language_model(docs).identify(docs).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred, row.score) == (("en", 1) if has_letter else ("und", 0))
        assert row["a.b"] == row["row"] == "extra"


def test_language_is_undetermined_without_training_data(spark):
    assert predict_languages(
        spark, fit_language_model(documents(spark, [])), "word"
    ) == [("und", 0)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    held_out = document_languages(spark, sample_dir).filter("held_out")
    predictions = held_out.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert (
        sum(row.lang == row.lang_pred for row in predictions)
        >= math.ceil(0.97 * len(predictions))
        > 0
    )
