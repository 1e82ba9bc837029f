"""Parquet tables read by name from a folder, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline.schemas import TABLES
from surgeline.session import size_shuffles


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema declared for ``name``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade table of ``root``; also has the session split its shuffles by the table's size."""
    size_shuffles(spark, table_path(root, "trades"))
    return read_table(spark, root, "trades")
