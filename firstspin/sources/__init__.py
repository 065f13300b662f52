"""Readers and writers for landed responses, the catalog, the outbox and keyed tables."""
