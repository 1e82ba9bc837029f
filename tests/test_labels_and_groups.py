"""Wider event labels, padded replay features and the groups' track record, held against the jobs they extend."""

import pytest
from pyspark.sql import functions as F

from surgeline.operators.episodes import label_events
from surgeline.plans import replay_jobs
from surgeline.schemas import MARKET_FEATURES
from tests.oracle import data_root


@pytest.mark.parametrize(
    "event, seconds, span, labelled",
    [
        ("16:00:00", 15, 30, [0, 15]),
        ("16:00:00", 15, 0, [0]),
        ("16:00:10", 5, 0, [10]),
        ("16:00:10", 15, 30, [0, 15, 30]),
        ("16:00:05", 25, 20, [0]),
        ("16:00:00", 5, 30, [0, 5, 10, 15, 20, 25]),
    ],
)
def test_labels_cover_the_seconds_after_the_event(spark, event, seconds, span, labelled):
    """Buckets that only touch the labelled seconds stay normal."""
    starts = spark.range(-10, 20).select((F.col("id") * seconds).alias("after"))
    date = F.timestamp_seconds(F.unix_timestamp(F.lit("2020-03-14 16:00:00")) + F.col("after"))
    rows = starts.withColumns({"date": date, "event_time": F.to_timestamp(F.lit(f"2020-03-14 {event}"))})
    found = label_events(rows, seconds, span).where("gt = 1").select("after").collect()
    assert sorted(r.after for r in found) == labelled


def test_padding_leaves_the_price_means_alone(spark):
    root = data_root("sf0.001")
    plain = replay_jobs.replay_features(spark, root).toPandas().set_index(["file_name", "date"]).sort_index()
    padded = replay_jobs.replay_padded_features(spark, root).toPandas().set_index(["file_name", "date"]).sort_index()
    assert plain.index.equals(padded.index)
    assert plain[["avg_price", "avg_price_max"]].equals(padded[["avg_price", "avg_price_max"]])
    assert padded[MARKET_FEATURES].notna().all().all()
