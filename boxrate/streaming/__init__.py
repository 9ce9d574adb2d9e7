"""Structured Streaming jobs: watch feed folders and stage, count and price each arriving file."""
