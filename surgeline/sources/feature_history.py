"""The labelled feature history, read with its declared schema and validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.schemas import CLOCK_FEATURES, FEATURE_HISTORY, RESOLUTIONS
from surgeline.sources.tables import read_table

HISTORY_COLUMNS = FEATURE_HISTORY.fieldNames()


def invalid_reason() -> Column:
    """Why a feature row is unusable, or NULL for a valid row."""
    clock_ok = F.lit(True)
    for c in CLOCK_FEATURES:
        clock_ok = clock_ok & F.coalesce(F.col(c).between(-1.0, 1.0), F.lit(False))
    return (
        F.when(~F.coalesce(F.col("gt").isin(0, 1), F.lit(False)), F.lit("bad_label"))
        .when(~F.coalesce(F.col("resolution").isin(*RESOLUTIONS), F.lit(False)), F.lit("bad_resolution"))
        .when(~clock_ok, F.lit("clock_out_of_range"))
    )


def validate(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid rows, and the invalid rows with their reason."""
    tagged = history.withColumn("_reason", invalid_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    invalid = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid.select(*HISTORY_COLUMNS), invalid


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_history")


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Plain or gzip feature CSV exports; ``inf`` reads as infinity."""
    return (
        spark.read.schema(FEATURE_HISTORY)
        .option("header", True)
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .csv(path)
    )


def write_history(df: DataFrame, path: str, decimals: int = 3) -> None:
    """One table per resolution, floats rounded to ``decimals``."""
    floats = [f.name for f in FEATURE_HISTORY.fields if f.dataType.simpleString() == "double"]
    rounded = df.select(*[F.round(F.col(c), decimals).alias(c) if c in floats else F.col(c) for c in df.columns])
    rounded.write.mode("overwrite").partitionBy("resolution").parquet(path)
