"""Warehouse load jobs: full refreshes, incremental loads and their component steps.

Every job takes a source and an optional target directory to publish to. Without a target, it publishes to a new
directory under ``spark.checkpoint.dir``, which makes it a dry run.
"""
