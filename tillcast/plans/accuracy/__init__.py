"""Backtests and error reports."""
