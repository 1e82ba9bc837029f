"""Compares ways to train a detector for very rare pumps, on one common split."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.models import pipeline as MP
from surgeline.models import training as T
from surgeline.models.reduction import components_for_variance, project
from surgeline.operators import sampling as SA
from surgeline.plans.history_jobs import history
from surgeline.session import run_folder

#: Models fitted at the same time; each fit is a chain of short jobs that leaves cores idle.
PARALLEL_FITS = 4
FOREST = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt", "maxBins": 64}
BOOSTED = {"maxIter": 50, "stepSize": 0.3, "maxDepth": 5, "maxBins": 64}


def _logistic(train: DataFrame, weight: str | None = None):
    """L2 logistic regression with C = 0.1."""
    total = train.agg(F.sum(weight) if weight else F.count("*")).first()[0]
    return MP.classifier("logistic", weight_col=weight, maxIter=1000, regParam=10.0 / total, standardization=False)


def _forest(train: DataFrame, weight: str | None = None):
    return MP.classifier("forest", weight_col=weight, **FOREST)


def _boosted(train: DataFrame, weight: str | None = None):
    return MP.classifier("boosted", weight_col=weight, **BOOSTED)


@dataclass(frozen=True)
class Recipe:
    """A classifier and what is done to the training rows before it is fitted."""

    estimator: Callable
    balanced: bool = False
    smote: bool = False
    pca: bool = False


RECIPES = {
    "logistic": Recipe(_logistic),
    "logistic_balanced": Recipe(_logistic, balanced=True),
    "logistic_smote": Recipe(_logistic, smote=True),
    "forest": Recipe(_forest),
    "forest_smote": Recipe(_forest, smote=True),
    "forest_pca": Recipe(_forest, pca=True),
    "boosted": Recipe(_boosted),
}


def common_split(rows: DataFrame, held_out: float = 0.5, seed: int = 42) -> DataFrame:
    """Cleaned rows with ``split`` and ``z``, their inputs on the scale of the training rows, per resolution."""
    split = SA.stratified_split(SA.clean(rows, "finite"), held_out, seed)
    fitted = SA.fit_standardizer(split.where("split = 'train'"), ["resolution"], T.DETECTOR_INPUTS)
    return SA.apply_standardizer(split, fitted, ["resolution"], T.DETECTOR_INPUTS).select("resolution", "split", "gt", "z")


def held_out_scores(train: DataFrame, synthetic: DataFrame, test: DataFrame, recipe: Recipe) -> tuple[int, DataFrame]:
    """Fits ``recipe`` on ``train`` (and ``synthetic`` pump rows, if it asks for them), and scores ``test``.

    Returns the number of rows fitted on, and ``test`` with ``prob`` and ``predicted``. Where no pump is there to
    learn from, none is predicted.
    """
    if recipe.smote:
        train = train.unionByName(synthetic)
    n_fit = train.count()
    if train.where("gt = 1").isEmpty():
        return n_fit, test.withColumns({"prob": F.lit(0.0), "predicted": F.lit(0)})
    if recipe.pca:
        k, _, model = components_for_variance(train)
        train, test = (project(part, train, model, k).drop("z").withColumnRenamed("pc", "z") for part in (train, test))
    if recipe.balanced:
        train = T.with_weights(train, "balanced")
    vectors = train.select(F.col("gt").cast("double").alias("gt"), array_to_vector("z").alias("features"), *["weight"] * recipe.balanced)
    model = recipe.estimator(vectors, *["weight"] * recipe.balanced).fit(vectors)
    return n_fit, MP.pump_probability(model, test.withColumn("features", array_to_vector("z")))


def compare_training_recipes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How well each of :data:`RECIPES` finds held-out pumps, per resolution.

    Half of each class is held out, the same rows for every recipe, and takes no part in scaling,
    oversampling, reduction or fitting.
    """
    out = out or run_folder(spark, "compare_training_recipes")
    rows = common_split(history(spark, root).dropDuplicates())
    rows.write.mode("overwrite").partitionBy("resolution", "split").parquet(f"{out}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    made = SA.smote(stored.where("split = 'train'"), ["resolution"]).where("synthetic").select("resolution", "gt", "z")
    made.write.mode("overwrite").partitionBy("resolution").parquet(f"{out}/synthetic")
    synthetic = spark.read.schema(made.schema).parquet(f"{out}/synthetic")

    def evaluated(task: tuple[str, str]) -> tuple:
        resolution, name = task
        own = F.col("resolution") == resolution
        train, test = (stored.where(own & (F.col("split") == part)).select("gt", "z") for part in ("train", "test"))
        n_fit, scored = held_out_scores(train, synthetic.where(own).select("gt", "z"), test, RECIPES[name])
        hit, actual = F.col("predicted") == 1, F.col("gt") == 1
        n, positives, found, right = scored.agg(F.count("*"), F.count_if(actual), F.count_if(hit), F.count_if(hit & actual)).first()
        return (resolution, name, n_fit, n, positives, right / found if found else 0.0, right / positives if positives else 0.0,
                2 * right / (found + positives) if found + positives else 0.0)

    resolutions = [r[0] for r in stored.select("resolution").distinct().orderBy("resolution").collect()]
    tasks = [(resolution, name) for resolution in resolutions for name in RECIPES]
    with ThreadPool(PARALLEL_FITS) as pool:
        results = pool.map(inheritable_thread_target(spark)(evaluated), tasks, chunksize=1)
    return spark.createDataFrame(
        results, "resolution string, recipe string, n_fit long, n_test long, test_positives long, precision double, recall double, f1 double"
    )
