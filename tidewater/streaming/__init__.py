"""Structured Streaming jobs: raw log collection, product drop pickup and streaming sessions."""
