"""The feature table, its splits and its encodings."""
