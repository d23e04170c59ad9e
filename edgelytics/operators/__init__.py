"""DataFrame -> DataFrame building blocks: log parsing, enrichment, windowed
and batch reports, record parsing, text counts, features and clustering."""
