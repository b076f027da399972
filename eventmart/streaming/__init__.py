"""Structured Streaming versions of the landing and summary jobs.

Every job reads files as they arrive, keeps its progress in a checkpoint
folder and writes with exactly-once effect: a restarted query resumes from the
checkpoint, and a micro-batch replayed after a failure rewrites the same rows
instead of adding new ones.
"""
