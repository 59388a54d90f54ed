"""Structured Streaming jobs: sources are streams, outputs are idempotent per micro-batch.

Each job takes its input streams and an output folder, starts a query with
a checkpoint under that folder and returns the ``StreamingQuery``. The
``run_*`` helpers run a job over the tables of a data folder until all
input present is processed (``availableNow``) and read the result back.
"""
