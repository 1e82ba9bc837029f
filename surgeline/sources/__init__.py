"""Readers with declared schemas, ingest with quarantine, sinks and the exchange backfill."""

from surgeline.sources.tables import read_table

__all__ = ["read_table"]
