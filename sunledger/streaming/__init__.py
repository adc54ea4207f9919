"""Tables maintained incrementally with Structured Streaming.

Readings can arrive months late, so no watermark could safely evict Spark's built-in state. Each job
keeps its state in partitioned tables instead, and a micro-batch recomputes only the results that
its series and days affect. Updates are idempotent and order-independent, so replaying a batch after
a restart is safe.
"""
