"""Structured Streaming jobs over landed entry lines and indicator pages.

Each job reads a folder of landed files as a stream, keeps its state in the
checkpoint folder it is given, and commits every micro-batch to a table
store under a batch-id record, so a restarted query neither loses nor
repeats a batch.
"""
