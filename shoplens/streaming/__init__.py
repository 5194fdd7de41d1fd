"""Incremental reports over append-only streams of the raw tables."""
