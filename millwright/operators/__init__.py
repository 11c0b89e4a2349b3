"""DataFrame-to-DataFrame transformations that do not write their results to storage."""
