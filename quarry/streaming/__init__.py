"""Structured Streaming jobs.

Every job reads files as they land in a source folder, keeps its progress
(and any aggregation state) in a checkpoint folder, and can be stopped and
started again at any point: Spark replays an unfinished micro-batch with the
same id and the same files, and every sink here is idempotent per batch id.

``start_*`` functions return the running ``StreamingQuery``; with
``available_now=True`` (the default) the query processes what has landed and
stops, which is how scheduled incremental loads run; otherwise it runs a
micro-batch every ``trigger_interval`` until stopped.
"""
