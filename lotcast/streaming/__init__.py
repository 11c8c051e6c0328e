"""Structured Streaming jobs that keep the gate counts and error summaries current."""
