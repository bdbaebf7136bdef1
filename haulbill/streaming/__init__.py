"""Structured Streaming jobs: continuous intake and live billing metrics."""
