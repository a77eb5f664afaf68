"""Readers: segment lines, message topics, saved reports, sensor files."""
