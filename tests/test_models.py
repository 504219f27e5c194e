"""Test rating biases and factor models against dense NumPy results and held-out ratings."""

import threading
import time
from unittest import mock

import numpy as np
import pytest

from reelkin import settings
from reelkin.jobs import models
from reelkin.jobs.shared_sql import HELD_OUT_CELLS
from reelkin.operators.factors import FactorModel, FactorSettings, FactorTrainer
from reelkin.sources.output import Output
from tests.support import (
    DenseMatrix,
    assert_same_rows,
    configured,
    run_reference_query,
    measured,
    rows,
)
from tests.test_growth import long_tailed, make_matrix


def vectors(factors_df) -> np.ndarray:
    return np.array([vector for _, vector in rows(factors_df)])


def rms(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def test_biases_match_dense_reference(spark, awkward_dir, either_plan):
    dense = DenseMatrix.of(awkward_dir)
    seen = dense.seen
    residuals = dense.ratings - dense.ratings[dense.seen].mean()
    user_biases = np.zeros(len(dense.users))
    for _ in range(3):
        item_biases = ((residuals - user_biases[:, None]) * seen).sum(axis=0) / (
            seen.sum(axis=0) + 10
        )
        user_biases = ((residuals - item_biases) * seen).sum(axis=1) / (
            seen.sum(axis=1) + 10
        )

    _, ids, counts, biases = zip(
        *rows(models.rating_biases(spark, awkward_dir, passes=3))
    )
    assert list(ids) == dense.items + dense.users
    assert list(counts) == [*seen.sum(axis=0), *seen.sum(axis=1)]
    assert biases == pytest.approx([*item_biases, *user_biases], abs=1e-9)


def test_recommendations_match_top_unseen_items_from_saved_factors(
    spark, awkward_dir, tmp_path, either_plan
):
    dense = DenseMatrix.of(awkward_dir)
    recommendations_df = models.als_recommend(spark, awkward_dir, tmp_path)
    model = FactorModel.load(Output(spark, tmp_path))
    scores = (vectors(model.user_factors) @ vectors(model.item_factors).T).round(9)
    assert rms((scores - dense.ratings)[dense.seen]) < dense.ratings[dense.seen].std()

    top_k = np.argsort(np.where(dense.seen, np.inf, -scores), axis=1, kind="stable")[
        :, :10
    ]
    assert rows(recommendations_df, "user_id", "rank", "item_id", "score") == [
        (user, rank, dense.items[item_idx], pytest.approx(scores[user_idx, item_idx]))
        for user_idx, user in enumerate(dense.users)
        for rank, item_idx in enumerate(top_k[user_idx], start=1)
    ]


def test_recommended_movies_are_rated_above_global_mean(spark, sample_dir):
    dense = DenseMatrix.of(sample_dir)
    item_means = dict(
        zip(dense.items, dense.ratings.sum(axis=0) / dense.seen.sum(axis=0))
    )
    recommended = rows(models.als_recommend(spark, sample_dir), "item_id")
    assert (
        np.mean([item_means[item] for (item,) in recommended])
        > dense.ratings[dense.seen].mean()
    )


def test_predictions_beat_global_mean_baseline(spark, larger_sample_dir, tmp_path):
    training = DenseMatrix.of(larger_sample_dir, HELD_OUT_CELLS)
    global_mean = training.ratings[training.seen].mean()
    predictions_df = models.als_predict_ratings(spark, larger_sample_dir, tmp_path)
    held_out = run_reference_query(
        larger_sample_dir, f"WITH {HELD_OUT_CELLS} FROM test"
    )
    assert_same_rows(predictions_df.drop("cold", "prediction"), held_out)

    cells_pdf = predictions_df.toPandas()
    warm_pdf = cells_pdf[~cells_pdf.cold]
    assert cells_pdf.prediction.between(1, 5).all()
    assert (
        cells_pdf.cold.any()
        and (cells_pdf.cold != cells_pdf.item_id.isin(training.items)).all()
    )
    assert np.allclose(cells_pdf[cells_pdf.cold].prediction, global_mean)
    rmse = rms(warm_pdf.prediction - warm_pdf.rating)
    assert rmse < 0.8 * rms(global_mean - warm_pdf.rating)
    assert Output(spark, tmp_path).notes["rmse"] == pytest.approx(rmse)


def test_tuning_saves_model_with_best_hyperparameters(spark, sample_dir, tmp_path):
    trials_df = models.als_tune(
        spark, sample_dir, tmp_path, factor_counts=(4,), regs=(0.1, 3)
    )
    low_reg, high_reg = trials_df.orderBy("reg").collect()
    assert (low_reg.best, high_reg.best) == (True, False)
    assert low_reg.rmse < 0.9 * low_reg.baseline_rmse < high_reg.rmse
    assert FactorModel.load(Output(spark, tmp_path)).settings == FactorSettings(4, 0.1)


@pytest.mark.parametrize("coordinates", [10_000, 90])
def test_similar_movies_are_exact_in_factor_space(spark, coordinates):
    factors = (
        np.random.default_rng(2).normal(size=(150, 3)).astype(np.float32).astype(float)
    )
    factors[100:] = factors[0]
    factors_df = spark.createDataFrame(
        enumerate(factors.tolist()), "item_id LONG, vector ARRAY<FLOAT>"
    )
    with configured(spark, {settings.BROADCAST_COORDINATES.key: coordinates}):
        similar_df = FactorModel(
            FactorSettings(3), None, factors_df
        ).most_similar_items(4)

    normalized = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    cosines = (normalized @ normalized.T).round(9) - 3 * np.eye(150)
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :4]
    expected = [
        (item, rank + 1, similar_item)
        for (item, rank), similar_item in np.ndenumerate(top_k)
    ]
    assert rows(similar_df, "item_id", "rank", "similar_item_id") == expected


def test_returns_similar_movies_for_every_movie(spark, awkward_dir):
    similar_df = models.als_similar_movies(spark, awkward_dir, n=3)
    expected = [
        (item, rank) for item in DenseMatrix.of(awkward_dir).items for rank in (1, 2, 3)
    ]
    assert (
        rows(similar_df.where("item_id != similar_item_id"), "item_id", "rank")
        == expected
    )


def test_factor_replication_does_not_grow_with_task_count(spark):
    trainer = FactorTrainer(make_matrix(spark, long_tailed(200)))
    shuffle_counts = []
    for n_tasks in (0.1, 32):
        conf = {settings.ROWS_PER_TASK.key: int(trainer.matrix.n_cells / n_tasks)}
        with configured(spark, conf), measured(spark) as task_metrics:
            trainer.fit(FactorSettings(4, iterations=3, implicit=True))
        shuffle_counts.append(task_metrics["shuffled"])
    assert shuffle_counts[1] <= 1.2 * shuffle_counts[0]


def test_tuning_limits_concurrent_fits_to_core_count(spark, awkward_dir):
    model = FactorTrainer(make_matrix(spark, long_tailed(20))).fit(
        FactorSettings(2, iterations=1)
    )
    n_cores = spark.sparkContext.defaultParallelism
    semaphore = threading.Semaphore(n_cores)
    acquired = []

    def fake_fit(_, params: FactorSettings) -> FactorModel:
        acquired.append(semaphore.acquire(blocking=False))
        time.sleep(0.3)
        semaphore.release()
        return FactorModel(params, model.user_factors, model.item_factors)

    with mock.patch.object(FactorTrainer, "fit", fake_fit):
        trials_df = models.als_tune(
            spark, awkward_dir, factor_counts=(2,), regs=range(n_cores + 1)
        )
    assert acquired == [True] * (n_cores + 1)
    assert rows(trials_df, "reg") == [(reg,) for reg in range(n_cores + 1)]
