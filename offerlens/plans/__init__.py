"""End-to-end jobs: ingest, incremental load, compare, and one runner per query."""
