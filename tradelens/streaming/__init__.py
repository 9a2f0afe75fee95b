"""Structured Streaming jobs: raw files are read as they arrive, progress is
checkpointed, and every job can stop and restart without losing or doubling
rows."""
