"""Structured Streaming jobs: micro-batch writers, keyed state, snapshots and runners."""
