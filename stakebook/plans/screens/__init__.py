"""Short, common queries on the register, each demonstrating one query pattern."""
