"""Logical plans of the service's jobs: cleaners (bronze to silver), the play
pipeline, gold aggregates, the warehouse, affinity tables and marts."""
