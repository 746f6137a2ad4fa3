"""Backends and clients for calling an LLM on each row of a DataFrame."""
