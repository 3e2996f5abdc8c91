"""Board queries: director holdings, peer comparisons and board interlocks."""
