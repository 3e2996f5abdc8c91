"""Classification, clustering and recommendation models built on ownership data."""
