"""DataFrame-to-DataFrame operators of the availability analysis."""
