"""Structured Streaming jobs fed by landed files.

Each job reads its input folder as a file stream with a declared schema and
keeps its output in the table store.  Micro-batches are processed with
``foreachBatch`` by idempotent steps (anti-joins against what is stored,
partition overwrites, snapshots named by epoch), so a restart from the
checkpoint neither loses nor repeats work even if a batch is replayed.
"""
