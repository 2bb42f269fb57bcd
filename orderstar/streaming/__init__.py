"""Structured Streaming jobs over staged delivery files."""
