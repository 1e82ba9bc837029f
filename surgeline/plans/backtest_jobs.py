"""Whether a pump detector stays accurate over time, and what periodic retraining adds."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.models import pipeline as MP
from surgeline.operators import sampling as SA
from surgeline.plans.history_jobs import history
from surgeline.plans.model_jobs import fit_forest
from surgeline.session import run_folder

#: Models fitted at the same time; each fit is a chain of short jobs that leaves cores idle.
PARALLEL_FITS = 4


def _alerts(model, rows: DataFrame) -> DataFrame:
    """Adds ``predicted``. A model that no pump was there to learn from predicts none."""
    return MP.pump_probability(model, rows) if model else rows.withColumn("predicted", F.lit(0))


def backtest(rows: DataFrame, cutoff: dt.datetime = SA.CUTOFF) -> DataFrame:
    """Scores each quarter from ``cutoff`` on with a model fitted on all earlier rows, and with one fitted at the cutoff.

    ``rows`` are cleaned and have their ``quarter``; they are read once for each quarter, so they should be stored.
    """
    spark = rows.sparkSession
    later = rows.where(~SA.is_training(F.col("date"), cutoff))
    quarters = sorted(r.quarter for r in later.select("quarter").distinct().collect())
    starts = {q: max(cutoff, dt.datetime(q.year, q.month, q.day, tzinfo=dt.timezone.utc)) for q in quarters}

    def fitted(upto: dt.datetime) -> tuple:
        train = rows.where(SA.is_training(F.col("date"), upto))
        n, pumps = train.agg(F.count("*"), F.count_if(F.col("gt") == 1)).first()
        return n, fit_forest(train) if pumps else None

    moments = sorted({cutoff, *starts.values()})
    with ThreadPool(PARALLEL_FITS) as pool:
        models = dict(zip(moments, pool.map(inheritable_thread_target(spark)(fitted), moments, chunksize=1)))
    n_fit, model = models[cutoff]
    scored = _alerts(model, later).select("quarter", "resolution", "gt", "predicted", F.lit("static").alias("model"), F.lit(n_fit).alias("n_fit"))
    for quarter, start in starts.items():
        n_fit, model = models[start]
        own = _alerts(model, later.where(F.col("quarter") == quarter))
        scored = scored.unionByName(own.select("quarter", "resolution", "gt", "predicted", F.lit("retrained").alias("model"), F.lit(n_fit).alias("n_fit")))
    alert, pump = F.col("predicted") == 1, F.col("gt") == 1
    counts = scored.groupBy("quarter", "resolution", "model", F.col("n_fit").cast("long").alias("n_fit")).agg(
        F.count("*").alias("n_test"), F.count_if(pump).alias("test_positives"), F.count_if(alert).alias("alerts"), F.count_if(alert & pump).alias("caught")
    )

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(0.0)

    caught, alerts, positives = F.col("caught"), F.col("alerts"), F.col("test_positives")
    return counts.withColumns({
        "precision": share(caught, alerts), "recall": share(caught, positives), "f1": share(2 * caught, alerts + positives)
    })


def retraining_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per quarter and resolution: how a detector refitted on everything before the quarter does, and one never refitted."""
    out = out or run_folder(spark, "retraining_backtest")
    rows = SA.clean(history(spark, root).dropDuplicates(), "finite").withColumn("quarter", F.trunc("date", "quarter"))
    rows.write.mode("overwrite").partitionBy("quarter").parquet(f"{out}/rows")
    return backtest(spark.read.schema(rows.schema).parquet(f"{out}/rows"))
