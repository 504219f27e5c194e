"""Jobs that fit user and movie biases and ALS latent factor models to the ratings.

A factor model is published as ``user_factors`` and ``item_factors``, with its settings in the
output metadata, and can be read with ``FactorModel.load``. A score is the dot product of a user
vector and an item vector.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, isnull, lit

from reelkin.functions.measures import round_metric, root_mean_square
from reelkin.operators.biases import fit_biases
from reelkin.operators.catalogue import join_titles
from reelkin.operators.factors import FactorModel, FactorSettings, FactorTrainer
from reelkin.operators.holdout import Holdout
from reelkin.operators.matrix import CELL_KEY, RatingMatrix, clip_to_rating_scale
from reelkin.operators.peers import DEFAULT_SEED
from reelkin.plans.scratch import materialize
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Output


def rating_biases(
    spark: SparkSession, data_dir: str, *, passes: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit damped user and movie biases, which give a fairer score than the raw mean rating."""
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    return fit_biases(matrix, passes, damping).withColumn("bias", round_metric("bias"))


def _predict_test_ratings(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Predict test ratings, using the training mean for cold-start movies (flagged ``cold``)."""
    prediction = clip_to_rating_scale(coalesce("score", lit(holdout.training.mean)))
    return model.score(holdout.training, holdout.test).select(
        *CELL_KEY,
        "rating",
        isnull("score").alias("cold"),
        prediction.alias("prediction"),
    )


def als_predict_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_factors: int = 10,
    reg: float = 0.1,
    iterations: int = FactorSettings.iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train ALS on each user's earlier ratings and predict their latest, held-out ratings.

    Publishes ``predictions`` and the model, and records the ``rmse`` excluding cold-start movies.
    """
    holdout = Holdout.of(Dataset(spark, data_dir).ratings())
    settings = FactorSettings(n_factors, reg, iterations, seed=seed)
    model = FactorTrainer(holdout.training).fit(settings)
    output = Output(spark, out_dir)
    model.stage(output, predictions=_predict_test_ratings(model, holdout))
    error = expr("if(cold, NULL, prediction - rating)")
    return output.conclude("predictions", rmse=root_mean_square(error))


def als_tune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factor_counts: Sequence[int] = (5, 10),
    regs: Sequence[float] = (0.05, 0.1, 0.2),
    iterations: int = FactorSettings.iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search the number of factors and regularisation strength by RMSE on held-out ratings.

    Publishes the best model and the ``trials``, which include the RMSE of a global-mean baseline.
    """
    holdout = Holdout.of(Dataset(spark, data_dir).ratings())
    trainer = FactorTrainer(holdout.training)
    global_mean = lit(holdout.training.mean)

    def evaluate_model(model: FactorModel) -> DataFrame:
        warm_predictions = _predict_test_ratings(model, holdout).filter("NOT cold")
        return warm_predictions.agg(
            lit(model.settings.n_factors).alias("n_factors"),
            lit(float(model.settings.reg)).alias("reg"),
            count("*").alias("n_test"),
            root_mean_square(global_mean - col("rating")).alias("baseline_rmse"),
            root_mean_square(expr("prediction - rating")).alias("rmse"),
        )

    param_grid = sorted(set(product(factor_counts, regs)))
    models = trainer.fit_each(
        [FactorSettings(*params, iterations, seed=seed) for params in param_grid]
    )
    trials = materialize(reduce(DataFrame.union, map(evaluate_model, models)))
    best_trial = trials.orderBy("rmse", "n_factors", "reg").first()
    is_best = (col("n_factors") == best_trial.n_factors) & (
        col("reg") == best_trial.reg
    )
    output = Output(spark, out_dir)
    best_model = models[param_grid.index((best_trial.n_factors, best_trial.reg))]
    best_model.stage(output, trials=trials.withColumn("best", is_best))
    return output.conclude("trials", rmse=F.min("rmse"))


def als_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = 10,
    n_factors: int = 10,
    reg: float = 0.1,
    iterations: int = FactorSettings.iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend each user's top ``n`` unseen movies by predicted rating.

    Publishes ``recommendations`` and the model.
    """
    data = Dataset(spark, data_dir)
    matrix = RatingMatrix.of(data.ratings())
    model = FactorTrainer(matrix).fit(
        FactorSettings(n_factors, reg, iterations, seed=seed)
    )
    recommendations = join_titles(model.recommend(matrix, n), data.movies())
    recommendations = recommendations.select(
        "user_id", "rank", "item_id", "title", "score"
    )
    output = Output(spark, out_dir)
    model.stage(output, recommendations=recommendations)
    return output.conclude("recommendations")


def als_implicit_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = 10,
    n_factors: int = 24,
    reg: float = 0.1,
    iterations: int = FactorSettings.iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train implicit-feedback ALS and evaluate its top-``n`` recommendations on held-out movies.

    Publishes ``recommendations`` and the model, and records mean precision and recall across users.
    """
    holdout = Holdout.of(Dataset(spark, data_dir).ratings())
    settings = FactorSettings(n_factors, reg, iterations, implicit=True, seed=seed)
    model = FactorTrainer(holdout.training).fit(settings)
    recommendations = holdout.with_hits(
        model.recommend(holdout.training, n, holdout.tested_users)
    )
    output = Output(spark, out_dir)
    model.stage(
        output,
        recommendations=recommendations.select(
            "user_id", "rank", "item_id", "score", "hit"
        ),
    )
    user_metrics = holdout.ranking_quality(output.read("recommendations"), n)
    mean_metrics = user_metrics.agg(
        avg("precision").alias("precision"), avg("recall").alias("recall")
    )
    output.note(n=n, **mean_metrics.first().asDict())
    return output.conclude("recommendations")


def als_similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    probes: int = 24,
    n_factors: int = 10,
    reg: float = 0.1,
    iterations: int = FactorSettings.iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each movie's ``n`` nearest neighbours by cosine similarity of their latent factors.

    Neighbours need not have raters in common. The search is approximate: it scans only ``probes``
    regions of the factor space per movie, which gives high recall. With ``probes=0`` the search is
    exact, but its cost is quadratic in the catalogue size.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    model = FactorTrainer(matrix).fit(
        FactorSettings(n_factors, reg, iterations, seed=seed)
    )
    similar_items = model.most_similar_items(n, probes)
    return similar_items.select("item_id", "rank", "similar_item_id", "cosine")
