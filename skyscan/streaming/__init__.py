"""Structured Streaming jobs over arriving packet and telemetry files."""
