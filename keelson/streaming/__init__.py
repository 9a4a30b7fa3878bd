"""Exactly-once streaming ingestion and scoring of passenger records."""
