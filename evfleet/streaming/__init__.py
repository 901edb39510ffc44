"""Structured Streaming jobs over landed feed documents.

Documents land as one file of entries each; the header table names their
columns. The jobs read the landing folder as a file stream, one document
per micro-batch, and survive restarts through Spark's checkpoint plus
outputs that are written idempotently per batch id.
"""
