"""Structured Streaming versions of feed intake, audit, statistics upkeep and scoring."""
