"""Structured Streaming jobs: annotate and build databases as line files arrive."""
