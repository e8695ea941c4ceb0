"""Structured Streaming jobs that update tables incrementally as input arrives.

Each job returns a writer to pass to `marquee.streaming.runner.start`. Results are independent of
arrival order and micro-batch boundaries, and reprocessing a batch is idempotent.
"""
