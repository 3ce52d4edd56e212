"""Structured Streaming jobs: the dispatch flow and ingest run live over landing folders."""
