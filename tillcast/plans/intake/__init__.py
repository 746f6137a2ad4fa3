"""Validating incoming data and merging it into stored tables."""
