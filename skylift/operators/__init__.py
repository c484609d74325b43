"""DataFrame transformations shared across jobs. They do not read or write tables."""
