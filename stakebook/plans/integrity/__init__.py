"""Schema constraints, and batch audits that validate stored and pending rows against them."""
