"""Structured Streaming jobs: scoring requests and transactions, and monitoring served verdicts."""
