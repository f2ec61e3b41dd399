"""DataFrame transformations that build and validate the tables."""
