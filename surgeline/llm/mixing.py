"""A training mix in which every source holds its target share of words.

1. The words of each source, document after document, are packed into blocks of fixed length.
2. Every source has a quota of turns, one for each block it gives to the mix. A pseudorandom
   permutation deals all turns to the slots of the output shards. A shard's source counts are so
   a multinomial draw over the quotas, made without replacement: totals are met exactly.
3. A permutation of the source's own block numbers maps its turns to blocks: each pass over a
   source takes every block once, in an order of its own.
4. Turns and blocks meet in a join on source and block number.

All of it is DataFrame expressions. Random numbers are hashes of positions, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.rows import stored

#: A word, with the white space that follows it.
WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

WEIGHTS = (5, 2, 1)
#: A source is read at most so many times.
MOST_PASSES = 2
#: Groups in which a source's documents are counted side by side.
LANES = 1024
PERMUTATION_ROUNDS = 12


def source_targets(sizes: DataFrame, share: float = 1.5) -> DataFrame:
    """``source``, its ``number``, ``source_size`` and ``target``: the words that the mix takes from it.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, have
    the weights 5, 2, 1 and again from the start, and share ``share`` times all words. No target
    exceeds twice its source; what is cut off goes to the others by weight until none exceeds it.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    everything = Window.partitionBy()
    # by room for each unit of weight: those before a source are full when it is
    fullest = Window.orderBy("room", "weight", F.col("number"))
    full_before = F.coalesce(F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumn("number", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MOST_PASSES)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", (share * F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select(
            "source", "source_size", "number",
            F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))).alias("target"),
        )
    )


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """``index`` under a pseudorandom permutation of ``0 .. size - 1`` that ``seed`` chooses.

    Each round pairs every number with its mirror image around a random point and swaps a random
    half of the pairs, so every round is a permutation for any size.
    """

    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(seed, turn, F.lit("point")) - x, size)
        swapped = F.xxhash64(seed, turn, F.greatest(x, mirror)) % 2 == 0
        return F.when(swapped, mirror).otherwise(x)

    return F.reduce(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap)


def placed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``start``: where each text's words begin among those of its source."""
    counted = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                          F.xxhash64("text").alias("text_key"))
    # a source may hold most of the words, so its documents are summed in lanes and the lanes in order
    counted = counted.withColumn("lane", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(LANES)))
    lanes = counted.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select(
        F.col("source").alias("lane_source"), F.col("lane").alias("lane_number"), F.coalesce(F.sum("lane_size").over(before), F.lit(0)).alias("lane_start")
    )
    within = Window.partitionBy("source", "lane").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(lanes, F.col("source").eqNullSafe(F.col("lane_source")) & (F.col("lane") == F.col("lane_number")))
        .select("doc_id", "text_key", "source", "size", (F.col("start") + F.col("lane_start")).alias("start"))
    )


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix as slots: ``shard``, ``slot``, and the source's ``number`` and ``block`` that fill it."""
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    quotas = (
        targets.where("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("quota", F.least(MOST_PASSES * F.col("blocks"), quota))
        .withColumn("first", F.sum("quota").over(upto) - F.col("quota"))
        .withColumn("total", F.sum("quota").over(Window.partitionBy()))
        .where("quota > 0")
    )
    batch = 1 << 14
    batches = quotas.withColumn("batch", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / batch))))
    last = F.least(F.col("quota"), (F.col("batch") + 1) * batch) - 1
    # few rows here, very many below: the number keeps Spark from putting them into one task
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = batches.repartition(tasks, "number", "batch").withColumn("turn", F.explode(F.sequence(F.col("batch") * batch, last)))
    own = F.xxhash64(F.lit(seed), "number", F.floor(F.col("turn") / F.col("blocks")))
    return turns.select(
        "number",
        permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), own).alias("block"),
        permuted(F.col("first") + F.col("turn"), F.col("total"), F.lit(seed).cast("long")).alias("slot"),
    ).withColumn("shard", F.floor(F.col("slot") / shard_slots))


def plan_mix(docs: DataFrame, share: float = 1.5, block_words: int = 128, shard_slots: int = 8192, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Which words go where: the documents with their source's target, and the pieces of the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; null texts have no words. Documents:
    ``doc_id``, ``text_key``, ``size``, ``number``, ``start``, ``source_size``, ``target``. Pieces:
    ``shard``, ``slot``, ``number``, ``start`` of the document, ``first_word`` and ``words``.
    Copies of a row are documents of their own.
    """
    documents = stored(placed(docs), "placed_documents")
    targets = source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")), share)
    targets = stored(targets, "source_targets").withColumnRenamed("source", "target_source")
    documents = documents.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    # the slots grow with the corpus, which their plan doesn't show: without a hint they are broadcast
    slots = draw_slots(targets, block_words, shard_slots, seed)
    end = F.col("start") + F.col("size")
    spans = documents.where("size > 0").select(
        "number", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    until = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    spans = spans.select("number", "start", "block", first.alias("first_word"), (until - first).alias("words"))
    return documents, slots.hint("merge").join(spans, ["number", "block"]).select("shard", "slot", "number", "start", "first_word", "words")


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it."""
    documents, pieces = plan_mix(docs, **options)
    taken = pieces.groupBy("number", "start").agg(F.sum("words").alias("taken")).withColumn("any", F.lit(True))
    return documents.withColumn("any", F.col("size") > 0).join(taken, ["number", "start", "any"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``doc_id``, ``source``, ``first_word`` and ``text``, one row per piece.

    Sort by ``shard``, ``slot``, ``doc_id`` and ``first_word`` to read it in order. A piece keeps
    the white space that follows its words.
    """
    documents, pieces = plan_mix(docs, **options)
    wanted = (
        pieces.join(documents.where("size > 0").select("doc_id", "text_key", "number", "start"), ["number", "start"])
        .groupBy(F.col("doc_id").alias("row_id"), F.col("text_key").alias("row_text"))
        .agg(F.collect_list(F.struct("shard", "slot", "number", "first_word", "words")).alias("pieces"))
    )
    texts = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    words = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("row_id")) & (F.col("text_key") == F.col("row_text"))).select(
        "doc_id", "source", F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)).alias("all"), "pieces"
    )
    cut = F.transform(
        "pieces",
        lambda p: F.struct(
            p["shard"].alias("shard"), p["slot"].alias("slot"), p["first_word"].alias("first_word"),
            F.array_join(F.slice("all", (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "").alias("text"),
        ),
    )
    return words.select("doc_id", "source", F.explode(cut).alias("piece")).select(
        "piece.shard", "piece.slot", "doc_id", "source", "piece.first_word", "piece.text"
    )
