"""Readers: the log topic (Kafka or stored record files), stored tables with
fixed schemas, XML feeds and plain text files."""
