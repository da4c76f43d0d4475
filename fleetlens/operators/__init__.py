"""DataFrame transformations that operate on the whole fleet at once."""
