"""Readers and loaders for the household export."""
