"""Models that infer missing artist data."""
