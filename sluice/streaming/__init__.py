"""File-arrival driven jobs on Structured Streaming.

The stream's rows are landed files (path, size, landing time), discovered by Spark's file
source in landing-time order; the source's checkpoint is the durable record of which files
were processed. Each micro-batch reads its files with the header-bound scanner and writes
its output keyed by the batch id, so a batch replayed after a failure overwrites its own
earlier attempt instead of appending twice: exactly-once end to end.
"""
