"""Structured Streaming jobs over the request stream and the prediction log.

Every job reads Parquet files as a stream with an explicit schema, keeps its state
in a checkpoint folder, and writes through ``foreachBatch`` with writes keyed by the
batch id or merged by key, so a retried batch or a restart adds nothing twice.
"""
