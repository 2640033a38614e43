"""DataFrame transformations that parse, clean, merge and aggregate court records."""
