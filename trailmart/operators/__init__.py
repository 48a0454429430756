"""DataFrame transformations for the warehouse."""
