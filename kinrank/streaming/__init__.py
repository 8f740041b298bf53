"""Structured Streaming jobs.

Every job reads its input with a file stream source (new files are picked up
once each, tracked in the checkpoint), keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` into folders keyed by
batch id that a replayed batch simply overwrites -- so a restart after a stop
neither loses nor double-counts rows. ``run_until_caught_up`` drains what is
available (``availableNow``) and returns, which is how the batch-style entry
points use them; a long-running deployment starts the same writers with a
processing-time trigger instead.
"""
