"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive weeks late and must still be processed, so no stream uses a watermark. None uses a
state store either, as it would grow without bound. Instead, each micro-batch is reduced by key and
merged into the affected partitions of a stored table. Each job produces the same final table
regardless of arrival order or micro-batch boundaries.
"""
