"""Trade streams and an exactly-once batch sink."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surgeline.schemas import TRADES


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_glob(path: str) -> str:
    """One parquet file as a path for a file stream, which lists folders and globs."""
    return path.removesuffix(".parquet") + "[.]parquet"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trade_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trade rows arriving as parquet files under ``path`` (a folder or glob)."""
    return file_stream(spark, path, TRADES, max_files_per_trigger)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def ensure_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Lets Spark size the tasks of what a micro-batch does by its data; streams turn that off for their own state."""
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def batch_sink(path: str, transform=None, reads: int = 1):
    """A ``foreachBatch`` function writing batch ``i`` to ``<path>/batch_id=<i>`` exactly once.

    A batch whose folder was committed (``_SUCCESS``) is skipped when a restart replays it; a
    folder left half-written by a failed attempt of the same batch is replaced. A batch that
    ``transform`` reads more than once (``reads``) is held meanwhile, so that its state is worked on once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/batch_id={batch_id}"
        done, fs = _fs(spark, f"{target}/_SUCCESS")
        if fs.exists(done):
            return
        if reads > 1:
            batch.persist()
        with adaptive(spark):
            out = transform(batch, batch_id) if transform is not None else batch
            out.write.mode("overwrite").parquet(target)
        batch.unpersist()

    return write


def run_until_drained(writer, checkpoint: str) -> None:
    """Runs a stream writer over everything available now, from its checkpoint, then stops.

    State lies on executors' disks, so a long history takes no memory.
    """
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed batches of a :func:`batch_sink` table (without the batch id)."""
    ensure_folder(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
