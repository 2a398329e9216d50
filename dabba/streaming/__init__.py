"""Structured Streaming jobs over the live order feed.

The feed arrives as Parquet files of lines; a stream reads them with the declared schema.
Event time is ``received_at``; watermarks need a zone-aware timestamp, so a copy of it is
taken as the same wall-clock reading in UTC (``event_time``), which keeps every result
independent of the session time zone.
"""
