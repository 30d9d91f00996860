"""DataFrame-to-DataFrame operators of the banking jobs."""
