"""Composed plans: ingest, analytic queries, incremental runs and the runnable jobs."""
