"""surgeline: Spark jobs that find coordinated pump-and-dump trading in exchange trade data.

The package turns raw trade tables and streams into time bars and rolling order-flow
features, labels them from a registry of announced pumps, profiles the resulting feature
history, trains and evaluates rare-event classifiers with Spark MLlib and scores many symbols
at once, in batch or with Structured Streaming.

Modules are plain ``DataFrame -> DataFrame`` functions:

* ``sources``   -- declared-schema readers, ingest with quarantine, sinks, backfill
* ``functions`` -- column expressions (clock features, file names, time text, tiers)
* ``operators`` -- bars, rolling statistics, feature profiles, signals, profiling, sampling, metrics
* ``models``    -- MLlib pipelines, training, persistence and scoring
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result
* ``streaming`` -- Structured Streaming versions of ingest, bars, candles, features and alerts
"""

__all__ = ["session"]
