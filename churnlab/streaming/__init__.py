"""Structured Streaming jobs that keep churn measures current as rows arrive."""
