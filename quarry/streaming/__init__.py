"""Structured Streaming jobs. Sources are file streams with declared schemas; sinks are idempotent
(overwrite per batch, or append with the checkpoint guaranteeing exactly-once file commits)."""
