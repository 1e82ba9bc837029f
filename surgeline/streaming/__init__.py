"""Structured Streaming jobs: ingest, live deduplication, bars, candles, features and alerts."""
