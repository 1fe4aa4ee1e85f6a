"""DataFrame-to-DataFrame transformations for counts and accidents."""
