"""Industry aggregates, and relationships between companies in the same industry."""
