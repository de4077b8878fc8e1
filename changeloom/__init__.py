"""Spark jobs that ingest, store, audit and analyse the change feed of a family of wikis."""

__version__ = "0.1.0"
