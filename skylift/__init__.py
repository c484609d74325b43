"""Skylift: PySpark pipelines to ingest, join and report on local weather and marketing data."""

__version__ = "0.1.0"
