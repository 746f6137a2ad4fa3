"""Job entry points that read inputs and persist results. All jobs are safe to rerun."""
