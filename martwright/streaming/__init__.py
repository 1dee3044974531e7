"""Structured Streaming jobs: landing deliveries as they arrive, and keeping a mart current."""
