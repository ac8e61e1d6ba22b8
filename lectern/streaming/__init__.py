"""Structured Streaming: sources, windowed aggregations, exactly-once sinks and stream jobs."""
