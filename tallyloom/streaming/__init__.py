"""Structured Streaming jobs: continuous word counts and key-value upserts."""
