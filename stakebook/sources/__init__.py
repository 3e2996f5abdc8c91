"""Read the register and its feeds, and stage and publish tables."""
