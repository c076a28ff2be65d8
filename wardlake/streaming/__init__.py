"""Structured Streaming versions of the incremental jobs.

Each job reads landed files as a stream, keeps its state in a checkpoint and writes through an exactly-once
sink, so it can be stopped and restarted without losing or repeating rows. ``run_available`` processes
whatever has landed and stops, which is how a scheduled incremental run uses them.
"""
