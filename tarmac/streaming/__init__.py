"""Structured Streaming jobs over arriving received lines and scoring requests.

Every job keeps its progress in a checkpoint folder and writes its output
so that replaying a micro-batch after a failure rewrites the same files:
per-batch outputs go to ``batch_id=<n>`` folders written in overwrite mode,
and stateful aggregations use Spark's state store. Stopping and restarting
a job at any point therefore neither loses nor doubles a line.
"""
