"""Structured Streaming jobs that keep fight tables current as scrapes arrive."""
