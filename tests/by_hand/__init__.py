"""Small synthetic registers with expected results calculated by hand from the rules."""
