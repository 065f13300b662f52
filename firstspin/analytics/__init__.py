"""Reports on the feed, releases, genres and artists."""
