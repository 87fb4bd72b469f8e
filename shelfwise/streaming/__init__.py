"""Structured Streaming jobs over page captures as they arrive.

Captures land as Parquet files in a folder; each job reads them with the
file stream source, checkpoints its progress next to its output, and keeps
an output table that equals the batch job over everything read so far,
however the files were batched, however late a capture arrived and however
often the job was stopped and restarted.
"""
