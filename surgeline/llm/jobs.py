"""The training-data jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm import chat, contamination, language_model, licences, lines, mixing, nearest, quality, repeats, simhash, warc
from surgeline.session import run_folder
from surgeline.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out(parts: int) -> F.Column:
    """Whether a document is kept from learning: one part in ``parts``, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item, the alignment score and the passage."""
    return contamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("text_key")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document from a classifier that learns from four fifths of the labels."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels").where(~_held_out(5)))
    scored = docs.select("doc_id", _held_out(5).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mixed_words(_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that stand elsewhere too."""
    return repeats.remove_repeats(_table(spark, root, "documents"), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256",
        repeats.whole_characters(F.col("kept")).alias("text"),
    )


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Chat turns formatted as training examples and stored, then what the stored examples say."""
    return chat.read_back(chat.format_conversations(turns))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors closest to every fiftieth vector by inner product, components in 1/256."""
    vectors = nearest.quantized(_table(spark, root, "embeddings"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives, equal payloads once, and what the archives say of each page."""
    path = f"{run_folder(spark, 'llm')}/warc"
    warc.write_warc(_table(spark, root, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a language model that learns from nine tenths of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_held_out(10), F.lit(False))
    scored = language_model.score_texts(docs, learn_from=docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs of all documents that state a licence, with its family."""
    return licences.find_licences(_table(spark, root, "documents"))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document has too."""
    kept = lines.drop_shared_lines(_table(spark, root, "documents"), min_chars=10, min_docs=2)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
