"""ridelake: a Spark lakehouse for ride-trip events and transit feeds.

The package turns a JSON trip message log into a typed, partitioned bronze
table, checks it against declared quality rules, builds the silver and gold
marts and dashboard datasets, lands zipped transit feeds, and monitors table
freshness.  Everything is a DataFrame transformation: functions take and return
DataFrames, and I/O happens only at the edges (``sources``, ``plans`` and
``streaming``).

Layout:

- ``functions``: schemas and reusable column expressions.
- ``sources``: table reads, atomic table writes, message streams, feed
  archives and storage listings.
- ``operators``: batch transformations (marts, quality, messages, freshness,
  analytics, feeds, models).
- ``streaming``: Structured Streaming jobs with durable checkpoints.
- ``plans``: multi-step jobs (gated mart refresh, compaction, backfill,
  incremental merges) and the ``jobs`` module, one callable per job.

``python -m ridelake list`` lists the jobs and ``python -m ridelake run JOB
LAKE_DIR`` runs one.
"""

__version__ = "0.1.0"
