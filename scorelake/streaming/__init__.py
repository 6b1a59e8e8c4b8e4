"""Structured Streaming jobs that update tables incrementally as files arrive.

Each ``start_`` function takes a streaming DataFrame and returns the running query. The checkpoint is stored next to
the job's tables, so a restart resumes where it stopped. Per-key state is kept in Spark's state store, so the cost of a
micro-batch is proportional to its size. Each batch writes its own partition exactly once, so replays are idempotent.
No job sets a watermark: games and corrections are still processed even if they arrive decades late.
"""
