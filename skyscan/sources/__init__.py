"""Readers for landed survey tables, capture discovery, landing jobs and sinks."""
