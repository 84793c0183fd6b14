"""Whole jobs: each takes (spark, path) to a folder of plant tables, reads them with
their declared schemas, computes and, where the job keeps state, writes its
snapshots and quarantine tables under an output folder (by default a fresh
folder inside the session's shared working folder)."""
