"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one on target text and one
on the raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and keeping the top k samples k documents without
replacement (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
Texts are never shuffled.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from reelkin.llm.rows import clean_binary_labels
from reelkin.llm.text import (
    ASCII_WHITESPACE,
    GOLDEN_RATIO_64,
    hash_tokens,
    split_batches,
    lengths_to_run_ids,
    map_texts,
    sanitize_text,
    use_small_batches,
)
from reelkin.plans.parallel import share
from reelkin.plans.ranking import add_row_index
from reelkin.plans.scratch import materialize_with_count, scratch_scope
from reelkin.plans.skew import look_up

# Tokens are case-sensitive words and runs of punctuation.
_BYTE_CLASSES = bytes(
    0 if byte in ASCII_WHITESPACE else 1 if chr(byte) in string.punctuation else 2
    for byte in range(256)
)

# Replaces any token equal to the previous one, so repetition is one feature regardless of the word.
_REPEAT_MARKER = GOLDEN_RATIO_64

# Log ratios are quantized to multiples of this, so their sums are exact in any order.
_RESOLUTION = 2.0**-20


def _features(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens, lengths = hash_tokens(texts, _BYTE_CLASSES)
    rows = lengths_to_run_ids(lengths)
    is_same_row = rows[1:] == rows[:-1]
    tokens[1:][is_same_row & (tokens[1:] == tokens[:-1])] = _REPEAT_MARKER
    hashes = np.concatenate(
        [tokens, (tokens[:-1] * GOLDEN_RATIO_64 + tokens[1:])[is_same_row]]
    )
    buckets = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
    return np.concatenate([rows, rows[1:][is_same_row]]), buckets


def _count_buckets(docs: DataFrame, hash_bits: int) -> np.ndarray:
    """Count the occurrences of each of the ``2 ** hash_bits`` buckets across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << hash_bits, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _features(batch["text"], hash_bits)[1], minlength=len(counts)
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "bucket LONG, n LONG"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << hash_bits
    )


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of each hash bucket's probability in target text to that in raw text."""

    log_ratios: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        *,
        hash_bits: int = 14,
        smoothing: float = 10.0,
        seed: int = 42,
    ) -> "ImportanceModel":
        """Fit on the ``text`` column of both DataFrames. If either has no tokens, all weights are 1.

        ``smoothing`` is added to each target count, and proportionally to each raw count.
        """
        target_counts = _count_buckets(target, hash_bits)
        raw_counts = _count_buckets(raw, hash_bits)
        expected_counts = (
            raw_counts * target_counts.sum() / raw_counts.sum()
            if raw_counts.any()
            else target_counts
        )
        log_ratios = np.log((target_counts + smoothing) / (expected_counts + smoothing))
        return cls(np.round(log_ratios / _RESOLUTION) * _RESOLUTION, seed)

    def _sums(self, texts: pa.Array) -> pa.Array:
        rows, buckets = _features(texts, len(self.log_ratios).bit_length() - 1)
        log_weights = np.bincount(rows, self.log_ratios[buckets], len(texts)).astype(
            float
        )
        feature_counts = np.bincount(rows, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [feature_counts, log_weights], ["n_features", "log_weight"]
        )

    def _weight(self, docs: DataFrame) -> Column:
        use_small_batches(docs.sparkSession)
        get_model = share(docs.sparkSession, self)
        return_type = "STRUCT<n_features: BIGINT, log_weight: DOUBLE>"
        return arrow_udf(
            lambda texts: map_texts(texts, get_model()._sums), return_type
        )(sanitize_text("text"))

    def _noise(self) -> Column:
        """Derive Gumbel noise from a hash of id and text, so it is deterministic on task retry."""
        random_bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "text"), 12)
        return -log(-log((random_bits + 0.5) / 2.0**52))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Score every row, returning ``(doc_id, n_features, log_weight, priority)``.

        ``priority`` is the log weight plus Gumbel noise. A null or empty text has no features and a
        log weight of 0.
        """
        weight = self._weight(docs).alias("weight")
        noise = self._noise().alias("noise")
        scored = docs.select("doc_id", weight, noise)
        return scored.selectExpr(
            "doc_id", "weight.*", "weight.log_weight + noise AS priority"
        )

    def above(self, docs: DataFrame, cutoff: float) -> DataFrame:
        """Return the rows whose priority is at least ``cutoff``, unchanged."""
        return docs.filter(self._weight(docs)["log_weight"] + self._noise() >= cutoff)


@dataclass(frozen=True)
class ResampleResult:
    """The rows of ``docs`` whose priority in the materialized ``weights`` is at least ``cutoff``."""

    docs: DataFrame
    model: ImportanceModel
    weights: DataFrame
    cutoff: float

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, n_features, log_weight, priority, keep)`` for every row."""
        return self.weights.withColumn("keep", col("priority") >= self.cutoff)

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, recomputing weights to avoid a join."""
        return self.model.above(self.docs, self.cutoff)


def _find_kth_priority(weights: DataFrame, n_rows: int, k: int) -> float:
    if not 0 < k < n_rows:
        return -math.inf if k > 0 else math.inf
    with scratch_scope():
        sort_keys = [desc("priority"), "row_id"]
        priorities = weights.select(
            "priority", monotonically_increasing_id().alias("row_id")
        )
        ranked, _ = add_row_index(priorities, sort_keys, n_rows)
        return ranked.filter(col("position") == k - 1).collect()[0].priority


def resample(docs: DataFrame, model: ImportanceModel, k: int) -> ResampleResult:
    """Sample ``k`` rows of ``(doc_id, text)``, or all rows if there are fewer.

    Rows with the same id and text tie, so they are kept or dropped together.
    """
    weights, n_rows = materialize_with_count(model.weigh(docs))
    return ResampleResult(docs, model, weights, _find_kth_priority(weights, n_rows, k))


def _estimate_good_count(labelled_weights: DataFrame) -> int:
    """Count the rows whose mean log weight per feature exceeds the best decision threshold.

    The threshold is the midpoint of the range that misclassifies the fewest labels. The histogram
    has a bounded number of bins, because a mean cannot exceed the largest log ratio.
    """
    histogram = (
        labelled_weights.groupBy(
            expr("floor(100 * log_weight / greatest(n_features, 1)) AS bin")
        )
        .agg(count("*").alias("rows"), expr("nvl(sum(2 * label - 1), 0) AS net_good"))
        .toArrow()
        .sort_by("bin")
    )
    bins, row_counts, net_good = (column.to_numpy() for column in histogram.columns)
    if not (net_good > 0).any():
        return int(row_counts.sum())
    errors = np.cumsum([0, *net_good[net_good != 0]])
    edges = [-math.inf, *bins[net_good != 0], bins.max(initial=0) + 1]
    return int(row_counts[bins > np.mean(edges[errors.argmin() :][:2])].sum())


def resample_like_labelled(
    docs: DataFrame, labels: DataFrame, **fit_options
) -> ResampleResult:
    """Resample ``(doc_id, text)``, targeting the documents labelled 1 in ``(doc_id, quality)``.

    The sample size is the number of good rows estimated from the labels, or all rows unless both
    classes are present. Null ids and labels are ignored, and conflicting labels resolve to 1.
    ``fit_options`` are passed to ``ImportanceModel.fit``.
    """
    with scratch_scope() as keep:
        valid_labels, n_labels = materialize_with_count(
            clean_binary_labels(labels, "quality")
        )
        texts = docs.select("doc_id", "text")
        target = look_up(
            texts, valid_labels.filter("label = 1"), "doc_id", n_labels, "left_semi"
        )
        model = ImportanceModel.fit(texts, target, **fit_options)
        weights, n_rows = materialize_with_count(model.weigh(texts))
        k = _estimate_good_count(
            look_up(weights, valid_labels, "doc_id", n_labels, "left")
        )
        return ResampleResult(
            docs, model, keep(weights), _find_kth_priority(weights, n_rows, k)
        )
