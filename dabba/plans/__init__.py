"""Batch jobs over the feed and the order table: ingest, transform, load, merge, report."""
