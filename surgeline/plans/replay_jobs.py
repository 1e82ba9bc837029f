"""Jobs over replay recordings, replay cursors and analyst notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.functions.timefmt import display_text, iso_text
from surgeline.operators import bars as B
from surgeline.operators import cursors as C
from surgeline.operators import features as FE
from surgeline.operators.profiles import REPLAY, REPLAY_PADDED, FeatureProfile
from surgeline.session import run_folder, use_utc
from surgeline.sources import replay as RP
from surgeline.sources.tables import read_table


#: Dense replay rows that a task is given on average; a file's rows stay together.
DENSE_ROWS_IN_TASK = 100_000


def read_trades_lenient(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay trades from raw replay lines; skipped lines are counted per file and reason."""
    use_utc(spark)
    lines = read_table(spark, root, "replay_lines")
    out = out or run_folder(spark, "read_trades_lenient")
    RP.skipped_line_counts(lines).write.mode("overwrite").parquet(f"{out}/skipped")
    return RP.parse_replay(lines).select(
        "file_name", "line_no", "symbol", "time", "side", "price", "amount", "quote_volume"
    )


def replay_feature_rows(lines: DataFrame, seconds: int = 5, n: int = 700, profile: FeatureProfile = REPLAY) -> DataFrame:
    """Replay-profile features for every dense bar of every replay file."""
    buys = RP.parse_replay(lines).where(F.col("side") == "buy")
    bars = B.buy_bars(buys, ["file_name"], seconds)
    # few bars stand for many dense rows, so the number of tasks must follow from the latter;
    # Spark would leave out a shuffle into as many partitions as the bars are in
    spans = buys.groupBy("file_name").agg(((F.max("ms") - F.min("ms")) / (seconds * 1000)).alias("rows"))
    rows = spans.agg(F.sum("rows")).first()[0] or 0
    tasks = max(2 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(rows // DENSE_ROWS_IN_TASK))
    dense = B.densify(bars, ["file_name"], seconds).repartition(tasks, "file_name")
    return FE.replay_features(dense, ["file_name"], profile.at(seconds, n))


def replay_features(spark: SparkSession, root: str) -> DataFrame:
    """Features for every 5 s bucket of every replay file, with partial windows."""
    use_utc(spark)
    return replay_feature_rows(read_table(spark, root, "replay_lines"))


def replay_padded_features(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`replay_features`, with gaps in the count, volume and price-deviation statistics filled forward."""
    use_utc(spark)
    return replay_feature_rows(read_table(spark, root, "replay_lines"), profile=REPLAY_PADDED)


def time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Each note's instant as epoch ms, ISO text and display text, and whether its clock text agrees."""
    use_utc(spark)
    notes = read_table(spark, root, "annotations")
    ts = F.timestamp_seconds("epoch_seconds")
    clock = F.date_format(ts, "HH:mm:ss")
    return notes.select(
        "note_id",
        (F.col("epoch_seconds") * 1000).alias("epoch_ms"),
        iso_text(ts).alias("iso"),
        display_text(ts).alias("display"),
        ((F.col("time") == clock) | (F.col("time") == F.substring(clock, 1, 5))).alias("time_ok"),
    )


def annotations_in_window(spark: SparkSession, root: str) -> DataFrame:
    """The notes inside every replay cursor's window."""
    use_utc(spark)
    return C.annotations_in_window(read_table(spark, root, "view_cursors"), read_table(spark, root, "annotations"))


def annotation_status(spark: SparkSession, root: str) -> DataFrame:
    """Future, recent and past note counts per cursor, and its newest recent note."""
    use_utc(spark)
    return C.annotation_status(read_table(spark, root, "view_cursors"), read_table(spark, root, "annotations"))


def window_midpoint(spark: SparkSession, root: str) -> DataFrame:
    """The logged forest probability at the middle row of each cursor's window."""
    use_utc(spark)
    return C.window_midpoint(read_table(spark, root, "view_cursors"), read_table(spark, root, "scored_buckets"))
