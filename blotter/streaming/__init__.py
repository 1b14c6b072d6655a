"""Structured Streaming jobs.

Reports can arrive years late and be redelivered at any time, so no watermark is safe, and a state
store would have to hold every row ever seen. These jobs keep their state in partitioned tables
instead, and write each micro-batch idempotently so that it is safe to replay.
"""
