"""Incremental change detection over a stream of feed events or page requests."""
