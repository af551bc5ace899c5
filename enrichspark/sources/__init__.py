"""Parsers of the raw input tables, and file sinks."""
