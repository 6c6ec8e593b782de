"""Streaming jobs: keep splits, profiles, scores and metrics current as rows arrive."""
