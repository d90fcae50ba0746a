"""DataFrame -> DataFrame transformations of the feed."""
