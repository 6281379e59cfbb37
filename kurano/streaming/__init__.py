"""Structured Streaming jobs: file ingest, merge per micro-batch and hourly
volume counts. Each keeps its progress in a checkpoint under the shared
folder, and each micro-batch write is idempotent on its batch id, so a
restart neither skips nor repeats input."""
