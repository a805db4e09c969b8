"""DataFrame transformations that adapt, screen, deduplicate and summarise observations."""
