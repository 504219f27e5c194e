"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest character n-grams found in
the model (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
)

from reelkin.llm.rows import unwrap_rows, wrap_rows
from reelkin.llm.text import WordCache, map_texts, sanitize_text, use_small_batches
from reelkin.plans.parallel import share
from reelkin.plans.scratch import materialize, materialize_with_count, scratch_scope
from reelkin.plans.skew import look_up

UNDETERMINED = "und"

# A letter followed by letters and combining marks. The length cap keeps words short in scripts
# written without spaces; longer runs are split into multiple words.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"

# A feature unseen in a language is scored as this many times rarer than the model's rarest entry.
_UNSEEN_PENALTY_FACTOR = 10

_CACHE_BYTES = 96 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``languages`` is sorted by descending training word count, and ``entries`` holds
    ``(level, feature, lang, log_share)``. Level 0 holds words, and level n holds the character
    n-grams of space-padded words.
    """

    languages: tuple[str, ...]
    entries: pa.Table
    longest_gram: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, predicted from each row's full ``text``, and its posterior ``score``.

        A text that is null or has no letters gets ``und`` and 0, as do all texts if the model is
        empty. Ties go to the language with the most training words. Duplicate rows get the same
        prediction, and existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        use_small_batches(docs.sparkSession)
        get_scorer = share(docs.sparkSession, _Scorer(self))
        return_type = "STRUCT<lang: STRING, score: DOUBLE>"
        prediction = arrow_udf(
            lambda texts: map_texts(texts, get_scorer()), return_type
        )(sanitize_text("text"))
        scored = wrap_rows(docs, guess=prediction)
        return unwrap_rows(
            scored, lang_pred=col("guess.lang"), score=col("guess.score")
        )


class _BackoffModel:
    """Scores a word in every language, returning the scores as packed 32-bit floats."""

    def __init__(self, model: LanguageModel):
        unseen_log_prob = model.entries["log_share"].to_numpy().min(initial=0) - np.log(
            _UNSEEN_PENALTY_FACTOR
        )
        self._numbers = {
            language: index for index, language in enumerate(model.languages)
        }
        self._levels = [{} for _ in range(model.longest_gram + 1)]
        for batch in model.entries.to_batches(1 << 16):
            for level, feature, language, log_prob in zip(*batch.to_pydict().values()):
                weights = self._levels[level].setdefault(feature, [])
                weights.append(
                    (self._numbers[language], log_prob - float(unseen_log_prob))
                )

    def _fallbacks(self, word: str) -> Iterator[list]:
        """Yield the weights for the whole word, then for its n-grams from longest to shortest."""
        yield [self._levels[0][word]] if word in self._levels[0] else []
        for n in range(len(self._levels) - 1, 0, -1):
            padded, get_weights = f" {word} " if n > 1 else word, self._levels[n].get
            yield [
                weights
                for i in range(len(padded) - n + 1)
                if (weights := get_weights(padded[i : i + n]))
            ]

    def __call__(self, word: str) -> bytes:
        feature_weights = next(filter(None, self._fallbacks(word)), [])
        scores = [0.0] * len(self._numbers)
        for weights in feature_weights:
            for language_index, weight in weights:
                scores[language_index] += weight / len(feature_weights)
        return array("f", scores).tobytes()


class _Scorer:
    """Applies a model on the executors, where its lookup tables are built lazily on first use."""

    def __init__(self, model: LanguageModel):
        self._model, self._words = model, None

    def _guess(self, words: list[str]) -> tuple[str, float]:
        languages = self._model.languages
        if not (words and languages):
            return UNDETERMINED, 0.0
        scores = np.frombuffer(self._words.joined(words), np.float32).reshape(
            len(words), -1
        )
        totals = scores.sum(axis=0, dtype=float)
        return languages[totals.argmax()], round(
            1 / np.exp(totals - totals.max()).sum(), 6
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._words is None:
            self._words = WordCache(_BackoffModel(self._model), _CACHE_BYTES)
        tokenize = regex.compile(WORD_PATTERN).findall
        predictions = [
            self._guess(tokenize(text.lower())) for text in texts.to_pylist()
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )


def _count_features(docs: DataFrame, longest_gram: int) -> DataFrame:
    """Return ``(lang, level, feature, n)``, deriving n-gram counts from the word counts."""
    word_counts = materialize(
        docs.filter("lang IS NOT NULL")
        .select(
            col("lang").cast("string"),
            explode(
                regexp_extract_all(sanitize_text("text"), lit(WORD_PATTERN), 0)
            ).alias("word"),
        )
        .groupBy("lang", lower("word").alias("word"))
        .agg(count("*").alias("n"))
    )
    ngram_features = (
        word_counts.withColumn("level", explode(sequence(lit(1), lit(longest_gram))))
        .withColumn("word", expr("if(level > 1, concat(' ', word, ' '), word)"))
        .filter("length(word) >= level")
        .withColumn("place", expr("explode(sequence(1, length(word) - level + 1))"))
        .groupBy("lang", "level", expr("substring(word, place, level) AS feature"))
        .agg(F.sum("n").alias("n"))
    )
    word_features = word_counts.selectExpr("lang", "0 AS level", "word AS feature", "n")
    return word_features.union(materialize(ngram_features))


def fit_language_model(
    docs: DataFrame, *, longest_gram: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on all words in ``(lang, text)``, ignoring rows where either is null.

    The model is broadcast, so features are pruned by relative frequency within their language and
    level, with a cutoff that guarantees at most ``max_entries``. Pruned words are scored by backoff.
    """
    with scratch_scope():
        counts = _count_features(docs, longest_gram).withColumn(
            "kind", struct("lang", "level")
        )
        totals, n_lang_levels = materialize_with_count(
            counts.groupBy("kind").agg(expr("sum(n) AS total"))
        )
        entries = (
            look_up(counts, totals, "kind", n_lang_levels)
            .filter(expr("n / total") >= n_lang_levels / max_entries)
            .selectExpr("level", "feature", "lang", "ln(n / total) AS log_share")
            .toArrow()
        )
        ranked_languages = totals.filter("kind.level = 0").orderBy(
            desc("total"), "kind"
        )
        languages = tuple(
            row.kind.lang for row in ranked_languages.limit(max_entries).collect()
        )
    return LanguageModel(languages, entries, longest_gram)
