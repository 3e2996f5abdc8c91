"""Jobs that write to the register. Each publishes a new version without modifying its input."""
