"""DataFrame transformations that stay distributed when a table is skewed towards one series."""
