"""Structured Streaming jobs.

Every ``start_*`` function takes an input, a sink, a checkpoint and a trigger, and returns the
running job. The input is a stream, or ``Arrivals`` for jobs driven by message timestamps.
All state lives in Spark's state store and is built with partial aggregation before the shuffle,
so a hot key never sends all its clicks to a single task.
"""
