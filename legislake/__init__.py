"""Legislative data on Spark: ingest of bill and roll-call files into normalized
tables, incremental upkeep by content hash, analytic queries and ranked search."""

__version__ = "0.1.0"
