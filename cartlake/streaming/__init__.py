"""Structured Streaming jobs that update tables as deliveries arrive.

Each takes a stream of raw rows, an output path and a
:class:`~cartlake.streaming.run.Progress`, and returns the started query. When restarted with the
same paths, a job resumes without losing or duplicating rows. An output is tied to its checkpoint
folder, and a job fails on startup if only one of them was reset.
"""
