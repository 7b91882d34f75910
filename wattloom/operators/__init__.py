"""DataFrame transformations that process all substations at once."""
