"""Reusable DataFrame operators: surrogate keys, newest delivery, null-safe joins, top-k."""
