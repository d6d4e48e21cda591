"""Structured Streaming jobs: validation, rollups, activity, features and feed ingestion as data arrives."""
