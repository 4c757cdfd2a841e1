"""DataFrame transformations that make up the refresh pipeline."""
