"""Readers and writers: stored tables, watch workbooks, the history log,
the published snapshot and page fetching."""
