"""Structured Streaming jobs over landed event files: play ingestion into
silver, impression de-duplication, listening sessions and hourly counts."""
