"""Structured Streaming jobs that keep stored tables current and survive restarts."""
