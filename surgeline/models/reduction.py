"""Principal components of the standardized training features."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components_for_variance(train: DataFrame, keep: float = 0.95) -> tuple[int, float, object]:
    """The fewest components whose cumulative explained variance reaches ``keep``.

    ``train`` holds ``z`` arrays; Spark's PCA centres the covariance itself. Returns ``k``, the
    cumulative share at ``k`` and the fitted full PCA model.
    """
    vectors = train.select(array_to_vector("z").alias("v"))
    d = len(train.select("z").first()["z"])
    model = PCA(k=d, inputCol="v", outputCol="p").fit(vectors)
    shares = list(model.explainedVariance.toArray())
    total = 0.0
    for i, s in enumerate(shares):
        total += s
        if total >= keep - 1e-12:
            return i + 1, total, model
    return d, total, model


def project(df: DataFrame, train: DataFrame, model, k: int) -> DataFrame:
    """``z`` centred by the training mean, projected on the first ``k`` components (``pc``)."""
    d = len(train.select("z").first()["z"])
    means = train.select([F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(d)]).first()
    centred = F.array(*[F.col("z")[i] - F.lit(means[f"m{i}"]) for i in range(d)])
    pcs = model.pc.toArray()[:, :k]
    cols = [
        sum((centred[j] * F.lit(float(pcs[j, c])) for j in range(d)), F.lit(0.0)) for c in range(k)
    ]
    return df.withColumn("pc", F.array(*cols))


__all__ = ["components_for_variance", "project"]
