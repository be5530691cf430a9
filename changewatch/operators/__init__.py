"""DataFrame-to-DataFrame steps of the monitor."""
