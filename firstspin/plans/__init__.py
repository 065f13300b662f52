"""Batch jobs that combine the operators and write to the catalog or the outbox."""
