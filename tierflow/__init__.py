"""tierflow: configuration-driven medallion ingestion on Spark.

Feeds and their column rules live in two small control tables. Landed CSV
files are streamed with Structured Streaming; every micro-batch is fanned out
to a raw bronze layer, a quarantine for rows that fail the required checks, a
silver layer that keeps the current version of every key, a gold layer of daily
counts and a shared audit log. Two silver change streams are then combined by
a watermarked interval join.

Sub-packages:

* ``functions`` - Column -> Column building blocks (time parsing, formatting
  rules, loose rule-map parsing).
* ``sources``   - control tables, landing listings and CSV file sources.
* ``operators`` - DataFrame -> DataFrame steps shared by batch and streaming
  (validation, upsert, rollups, audit, joins, storage).
* ``streaming`` - the streaming jobs (medallion ingest, stream joins, stateful
  dedup and watermark measurements).
* ``plans``     - ready-to-run jobs over a directory of feed tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
