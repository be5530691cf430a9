"""Complete monitor cycles, backfills and the named jobs over a table folder."""
