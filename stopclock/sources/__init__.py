"""Readers and writers for input tables, stored tables, feed payloads and schedule files."""
