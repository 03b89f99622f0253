"""Composed jobs: the maintenance and revenue models, refreshes and upserts."""
