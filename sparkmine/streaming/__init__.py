"""Structured Streaming jobs over arriving export files.

Every job writes each micro-batch into its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a restart replaces its earlier, possibly partial, output:
together with the stream checkpoint this makes every table exactly-once.
"""
