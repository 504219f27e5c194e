"""Toxicity scores from a linear classifier on character n-grams with naive Bayes scaling.

Each hashed n-gram's count is multiplied by its log-count ratio between toxic and clean texts, and a
logistic regression is fitted on the result (Wang and Manning, "Baselines and Bigrams", 2012).
Scoring a corpus takes a single pass with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    expr,
    log,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelkin.llm.rows import clean_binary_labels
from reelkin.llm.text import (
    GOLDEN_RATIO_64,
    to_list_array,
    split_batches,
    lengths_to_run_ids,
    map_texts,
    sanitize_text,
    use_small_batches,
)
from reelkin.plans.parallel import share, estimate_task_count
from reelkin.plans.scratch import materialize_with_aggregates, scratch_scope

NGRAM_SIZES = (3, 4, 5)
_HASH_BITS = 22

# An n-gram is selected as a feature if a G-test on its class counts gives p < 0.001, and if it is
# at least twice as likely in one class as in the other.
_LEAST_EVIDENCE, _LEAST_RATIO = 10.83, math.log(2)

# Normalize counts by a root of the text length so chance matches do not accumulate in long texts.
_USUAL_LENGTH, _LENGTH_POWER = 500, 0.25


def _count_hashed_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return ``(row, bucket, count)`` arrays for hashed n-grams, plus the padded text lengths.

    If ``bucket_mask`` is given, only the buckets it selects are counted.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded], np.int64)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    rows = lengths_to_run_ids(lengths)
    hashes = code_points * GOLDEN_RATIO_64
    keys = []
    for n in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :]) * GOLDEN_RATIO_64
        if n in NGRAM_SIZES:
            buckets = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            within_text = rows[: len(hashes)] == rows[n - 1 :]
            positions = np.flatnonzero(
                within_text
                if bucket_mask is None
                else within_text & bucket_mask[buckets]
            )
            keys.append(rows[positions] << _HASH_BITS | buckets[positions])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> _HASH_BITS, keys & (1 << _HASH_BITS) - 1, counts, lengths


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over sorted feature hash ``buckets`` and their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format as ``(row, column, value)``."""
        bucket_mask = np.zeros(1 << _HASH_BITS, bool)
        bucket_mask[self.buckets] = True
        rows, buckets, counts, lengths = _count_hashed_ngrams(texts, bucket_mask)
        columns = np.searchsorted(self.buckets, buckets)
        length_norm = (1 + lengths / _USUAL_LENGTH) ** _LENGTH_POWER
        return (
            rows,
            columns,
            (1 + np.log(counts)) * self.ratios[columns] / length_norm[rows],
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self._features(texts)
        margins = self.bias + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array(np.round(0.5 + 0.5 * np.tanh(margins / 2), 6))

    def _scorer(self, docs: DataFrame):
        use_small_batches(docs.sparkSession)
        get_model = share(docs.sparkSession, self)
        return arrow_udf(lambda texts: map_texts(texts, get_model()._scores), "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full ``text`` is toxic.

        A null or empty text has no features and scores the model's base rate. Duplicate rows get
        the same score, and an existing ``score`` column is overwritten.
        """
        return docs.withColumn("score", self._scorer(docs)(sanitize_text("text")))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.where(self._scorer(docs)(sanitize_text("text")) < threshold)


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each hashed n-gram's document frequency in a partition's clean and toxic texts."""
    doc_freqs = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in split_batches(batches):
        rows, buckets, _, _ = _count_hashed_ngrams(batch["text"])
        flat_indices = batch["label"].to_numpy()[rows] << _HASH_BITS | buckets
        np.add.at(doc_freqs.reshape(-1), flat_indices, np.int32(1))
    seen = np.flatnonzero(doc_freqs[0] | doc_freqs[1])
    yield pa.record_batch(
        {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
    )


def _fit_naive_bayes(examples: DataFrame, max_features: int) -> ToxicityModel:
    """Select the most discriminative n-grams and compute their smoothed log-count ratios.

    The returned model has no weights yet.
    """
    counts, totals = materialize_with_aggregates(
        examples.mapInArrow(
            _count_ngrams_by_class, "bucket BIGINT, clean INT, toxic INT"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        share=expr("(nvl(sum(toxic), 0) + 1) / (nvl(sum(toxic + clean), 0) + 2)"),
    )
    priors = {"toxic": totals["share"], "clean": 1 - totals["share"]}
    log_ratio = log(
        (col("toxic") / priors["toxic"] + 2) / (col("clean") / priors["clean"] + 2)
    )
    g_statistic = 2 * sum(
        zeroifnull(col(label) * log(col(label) / expr("toxic + clean") / prior))
        for label, prior in priors.items()
    )
    top_features = (
        counts.select("bucket", log_ratio.alias("ratio"), g_statistic.alias("evidence"))
        .where((col("evidence") >= _LEAST_EVIDENCE) & (F.abs("ratio") >= _LEAST_RATIO))
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return ToxicityModel(
        top_features["bucket"].to_numpy(),
        top_features["ratio"].to_numpy(),
        np.empty(0),
        0.0,
    )


def _build_feature_vectors(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(label, features)`` with the features as sparse Spark ML vectors."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, columns, values = model._features(batch["text"])
            lengths = np.bincount(rows, minlength=len(batch))
            field_arrays = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), len(model.buckets), np.int32),
                to_list_array(columns.astype(np.int32), lengths).cast(
                    vector_fields[2].type
                ),
                to_list_array(values, lengths).cast(vector_fields[3].type),
            ]
            features = pa.StructArray.from_arrays(field_arrays, fields=vector_fields)
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 1 << 15,
    penalty: float = 1.0,
    iterations: int = 30,
) -> ToxicityModel:
    """Fit a toxicity model on ``(doc_id, text)`` documents with 0/1 ``(doc_id, toxic)`` labels.

    At most ``max_examples`` labels are sampled by id hash. Null ids and labels are ignored, and
    duplicate ids are collapsed to their maximum text and label. If either class has no examples or
    no n-gram passes feature selection, every text scores the smoothed fraction of toxic examples,
    which is below 0.5 if there are none.
    """
    use_small_batches(docs.sparkSession)
    sampled_labels = (
        clean_binary_labels(labels, "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope():
        examples, totals = materialize_with_aggregates(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(sanitize_text(F.max("text")).alias("text"))
            .drop("doc_id"),
            rows=count("*"),
            toxic=expr("count_if(label = 1)"),
        )
        n_toxic = totals["toxic"]
        n_clean = totals["rows"] - totals["toxic"]
        examples = examples.coalesce(
            estimate_task_count(docs.sparkSession, totals["rows"] * _USUAL_LENGTH)
        )
        model = _fit_naive_bayes(examples, max_features)
        if not (n_toxic and n_clean and len(model.buckets)):
            prior_log_odds = math.log((n_toxic + 0.5) / (n_clean + 1))
            return replace(
                model, weights=np.zeros(len(model.buckets)), bias=prior_log_odds
            )
        lr = LogisticRegression(
            regParam=penalty / totals["rows"],
            standardization=False,
            maxIter=iterations,
            tol=1e-4,
        )
        lr_model = lr.fit(_build_feature_vectors(examples, model))
    return replace(
        model, weights=lr_model.coefficients.toArray(), bias=lr_model.intercept
    )
