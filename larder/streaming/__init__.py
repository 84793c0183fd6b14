"""Structured Streaming forms of the incremental jobs.

Feeds are read as file streams from a landing folder (one or more Parquet
files per feed, picked by name). Every sink is written per micro-batch under
``batch_id=<n>`` with overwrite, so a batch replayed after a failure rewrites
the same files, and the checkpoint folder makes a restarted query resume
where it stopped. No watermark is used: a correction may name any past
shift, so no change may be dropped as late.
"""
