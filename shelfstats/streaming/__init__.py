"""Tables maintained incrementally with Structured Streaming.

Each job stores its tables and checkpoint under one path and resumes from there. The batch id is committed
with every write, so a batch replayed after a restart completes its remaining writes without duplicating any.
No job uses a watermark, because late data must always be processed.
"""
