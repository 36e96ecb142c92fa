"""Preparing text for training language models: scoring, filtering, packing.

Every operator takes and returns DataFrames. Where Python is needed it runs
on Arrow batches inside Spark's tasks, one batch at a time, so memory follows
the batch and never the table.
"""
