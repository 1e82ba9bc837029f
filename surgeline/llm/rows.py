"""How the text operators address rows, keep them, and store what they compute on the way.

A row is known by its ``doc_id`` together with a hash of its text, so that repeated or missing
ids never mix up two texts. Rows equal in both are copies and always share one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.session import run_folder

#: The columns that address a row of a document table.
ROW_KEY = ["doc_id", "text_key"]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the text as UTF-8 ``bytes`` (null text: empty), and nothing else."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.cast("binary").alias("bytes"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on :data:`ROW_KEY`; missing ids match each other."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with its own columns only, semi or anti joined to the rows named in ``found``."""
    hits = found.select(F.col("doc_id").alias("_row_id"), F.col("text_key").alias("_row_text"))
    text_key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["_row_id"]) & (text_key == hits["_row_text"]), how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps and lost
    executors never compute it again."""
    spark = df.sparkSession
    path = f"{run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
