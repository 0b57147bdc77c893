"""Utilities for reading input feeds and writing results."""
