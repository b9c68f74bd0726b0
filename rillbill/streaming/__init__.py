"""Structured Streaming jobs over meter reads arriving as Parquet files.

Reads land in a folder as files, in the order they were posted (`entered_at`). Every job reads that
folder as a stream with the declared schema, keeps its results in tables that each micro-batch updates,
and records its progress in a checkpoint folder, so a restart resumes from the last committed batch with
nothing lost or applied twice.
"""
