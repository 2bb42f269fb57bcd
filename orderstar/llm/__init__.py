"""Operators that prepare text for language-model training; each module documents its own method."""
