"""Streaming jobs: results kept current as raw lines arrive.

Each job reads a line table as a file stream, keeps its progress in a
checkpoint folder and writes results so that a restart resumes without loss
or double counting.  Aggregates are written as a changelog: every
micro-batch writes the keys it updated into its own ``batch=<id>`` folder,
replacing that folder when a batch is replayed, and readers take the latest
row per key.
"""
