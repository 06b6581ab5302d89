"""Operators Spark lacks as a single built-in: interval joins, feed loading, integrity checks,
sketches, connected components and the readmission model, each composed from DataFrame operations."""
