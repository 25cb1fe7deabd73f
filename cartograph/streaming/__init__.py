"""Structured Streaming versions of purchase staging and the state sales mart."""
