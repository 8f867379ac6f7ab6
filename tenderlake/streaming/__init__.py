"""Structured Streaming jobs over landed export files.

Each landed file is one export.  Streams read the landing folder with the
file source, one or a few files per micro-batch, and hand each micro-batch
to ``foreachBatch``, where the export-level logic runs as ordinary batch
plans.  The sink tables are append-only and written per micro-batch part,
so a replayed batch overwrites its own part: together with the stream
checkpoint, each export is applied exactly once across restarts.
"""
