"""Whole jobs: ingest runs that write tables, and the reports built on them."""
