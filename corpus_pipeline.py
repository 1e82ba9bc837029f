"""From crawled documents to a training mix, one stage after another.

Every stage takes ``(spark, docs, tables_folder)`` and returns the documents that the next one
works on, with the columns it was given; the last returns the mix. :func:`run` applies all of
them to ``documents.parquet`` and stores what each returns below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm import contamination, mixing, quality, repeats, simhash
from surgeline.llm.rows import ROW_KEY, join_rows, stored
from surgeline.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject (score of at least 0.3)."""
    model = quality.train(docs, spark.read.parquet(table_path(tables, "labels")))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    kept = simhash.one_per_group(simhash.near_duplicates(docs, shingle=3, radius=3))
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    once = join_rows(docs, kept, "left_semi").withColumn("_text_key", text_key)
    return once.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document without the passages of over 50 words, or of 400 bytes or more, that stand elsewhere too.

    A character of which only a part was repeated goes as a whole. ``n_chars`` is counted anew.
    """
    return repeats.without_repeats(docs, min_bytes=400, min_words=51)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = contamination.benchmark_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))
    return join_rows(docs, leaks.select(*ROW_KEY).distinct(), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training mix: the words of each source at its target share, dealt to shards."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of all documents of ``tables``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.lower().replace(" ", "_"))
    return docs
