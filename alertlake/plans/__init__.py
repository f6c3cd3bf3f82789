"""End-to-end jobs: daily and backfill loads, the zone load, response ingest
and landing, and the questions asked of the loaded tables."""
