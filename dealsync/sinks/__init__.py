"""Sinks that receive synced rows in acknowledged batches, and the outbox of pending batches."""
