"""Structured Streaming jobs over record streams.

Each ``start_*`` function takes a ``Consumer`` and returns the running query. Calling it again
with the same checkpoint resumes the job where it stopped.
"""
