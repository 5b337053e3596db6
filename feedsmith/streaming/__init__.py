"""Structured Streaming jobs: the article feed over a landing folder, the topic into tables."""
