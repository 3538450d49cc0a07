"""Readers of landed panel files and side tables, and the result sinks."""
