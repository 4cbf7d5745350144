"""Readers and writers: input tables, HTML, CSV text, exported files and stored tables."""
