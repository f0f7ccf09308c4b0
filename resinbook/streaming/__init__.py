"""Structured Streaming twins of the engagement, payment and notification jobs."""
