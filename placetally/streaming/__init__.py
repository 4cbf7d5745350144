"""Structured Streaming equivalents of the batch plans."""
