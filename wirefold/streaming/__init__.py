"""Structured Streaming jobs. Each takes a streaming DataFrame and starts checkpointed queries."""
