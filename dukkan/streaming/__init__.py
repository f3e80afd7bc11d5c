"""Structured Streaming jobs over uploaded change files.

Sources are folders (or single files) of Parquet uploads read with the declared schema.
None of the jobs sets a watermark: devices work offline and upload days late, and a late
sale must never be dropped.  Lasting state lives either in Spark's state store (per key,
kept for ever) or in versioned tables written by ``foreachBatch`` under the batch id, so a
restarted query re-running a batch rewrites the same version and counts nothing twice.
"""
