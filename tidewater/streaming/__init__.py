"""Structured Streaming forms of the jobs: checkpointed, restartable, idempotent sinks."""
