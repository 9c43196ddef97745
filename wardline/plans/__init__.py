"""Domain-specific DataFrame transformations, independent of storage locations."""
