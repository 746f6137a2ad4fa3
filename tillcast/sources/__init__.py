"""Table I/O: schemas, input directories, CSV exports and stored tables."""
