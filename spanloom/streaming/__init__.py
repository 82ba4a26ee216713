"""Structured Streaming over folders of Parquet files.

Every stream is checkpointed and produces the same result regardless of batch boundaries, arrival order or restarts. By
default it processes the available files and stops; pass ``every="1 minute"`` to keep it running.
"""
