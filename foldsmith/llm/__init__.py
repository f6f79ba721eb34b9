"""Operators that turn a raw text corpus into training data for language models.

They cover cleaning (language, secrets, benchmark contamination), deduplication (exact duplicates, near
duplicates, repeated passages) and formatting (chat examples, packed sequences, shards). See `documents`
for their shared conventions, and `jobs` for running them on a directory of tables.
"""
