"""Demand archetypes of items."""
