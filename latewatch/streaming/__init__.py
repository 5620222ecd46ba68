"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one target directory. When restarted on the same
directory, it resumes from the checkpoint with exactly-once semantics. No job uses a watermark,
because late events must always be processed.
"""
