"""tradeweave: versioned trade reconciliation on Apache Spark.

The library reconciles versioned trade events against a stored book of trades,
rejects stale versions and already-matured trades into an audit log, expires
matured trades, and keeps a curated latest-version book current through a
version-guarded upsert. Everything is expressed with DataFrame, SQL and
Structured Streaming operations so that Catalyst plans the work.
"""

__all__ = ["schema", "session"]
