"""Structured Streaming jobs that keep tables current as feeds arrive.

Each job reads a feed with ``readStream`` and merges every micro-batch with
``foreachBatch`` into tables partitioned so that a batch rewrites only the
partitions it touches (dynamic partition overwrite).  Merges are maxima of
structs led by the event order, which are associative and idempotent: any
split of the feed into batches, any arrival order and a replayed batch give
the same tables.  The stream checkpoint records consumed input; a commit
marker per batch id skips a batch that was already applied before a stop.
"""
