"""Structured Streaming monitors over arriving export part files."""
