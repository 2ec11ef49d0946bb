"""Incremental jobs: streamed view counts, streamed retail ingest and revenue,
and an insert-only merge of view keys. All of them survive restarts: progress
is recorded in a checkpoint folder and every write is idempotent per batch."""
