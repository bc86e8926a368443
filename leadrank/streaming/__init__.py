"""Structured Streaming jobs that keep tables, parameters and call lists up to date."""
