"""End-to-end jobs: ingest, statistics refresh, and the tables they own."""
