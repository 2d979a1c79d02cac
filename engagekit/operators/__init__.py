"""DataFrame-to-DataFrame operators of the engagement metrics."""
