"""Structured Streaming jobs over landed forecast rows.

Landed files are read as a stream; every job checkpoints its progress in a
folder the caller names (under ``spark.checkpoint.dir`` on a cluster), so a
restarted job neither loses nor repeats rows.
"""
