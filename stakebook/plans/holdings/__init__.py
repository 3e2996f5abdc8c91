"""Owner holdings and their valuation."""
