"""Structured Streaming jobs: incremental landing, staging and stream-side reports.

Every job keeps its progress in a checkpoint folder next to its sink.  Jobs
that write with ``foreachBatch`` write each micro-batch into its own
``batch_id=N`` folder with overwrite, so a replayed batch after a failure
replaces its earlier attempt instead of adding to it.
"""
