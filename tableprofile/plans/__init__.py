"""Whole jobs: profiles of tables and groups, and the upload ingest."""
