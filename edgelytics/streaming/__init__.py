"""Structured Streaming forms of the reports, the ingest job and alert
scoring, with file sinks, checkpoints and restartable bounded replays."""
