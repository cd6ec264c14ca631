"""DataFrame transformations. They don't depend on input paths or the current time."""
