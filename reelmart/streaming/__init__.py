"""Structured Streaming jobs that incrementally update tables from incoming files.

Corrections can arrive arbitrarily late, so these jobs use no watermark and never drop late data.
The published table serves as their state, and each micro-batch is merged into it idempotently.
Rerunning a job with the same ``target`` processes the files that have arrived since the previous run.
"""
