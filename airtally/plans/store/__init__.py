"""Maintenance of the cleaned store: late corrections, backfills, erasure and compaction."""
