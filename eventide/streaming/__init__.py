"""Structured Streaming jobs.

Each job reads its topic table as a stream with an explicit schema, processes
micro-batches with the batch operators, and writes through ``foreachBatch``
into folders keyed by the batch id. A batch re-run after a failure overwrites
its own output, and the stream's checkpoint makes a restart resume after the
last committed batch, so output is exactly once.
"""
