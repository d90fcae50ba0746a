"""Structured Streaming jobs of the feed: the ingesting consumer, running and
windowed aggregates over the topic, redelivery removal and file ingest."""
