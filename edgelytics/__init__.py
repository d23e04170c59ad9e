"""edgelytics: CDN log analytics, device-alert clustering and small text
reports as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers for the log topic, stored tables, XML feeds and nested events.
- ``functions``: column helpers, rule lists and window arithmetic.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (parsing, enrichment,
  windowed reports, features, clustering).
- ``plans``: complete jobs that read the named input tables under a root folder.
- ``streaming``: the same reports as Structured Streaming queries.
"""

__version__ = "0.1.0"
