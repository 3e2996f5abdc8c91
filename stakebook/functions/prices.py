"""Predicates and arithmetic for share prices, which are stored as 32-bit floats."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(price: str = "share_price") -> Column:
    """Check that a price is neither infinite nor NaN, which Spark orders above every number."""
    return expr(f"abs({price}) < float('inf')")


def is_valid_price(price: str = "share_price") -> Column:
    """Check that a price is finite and positive; null if the price is null."""
    return expr(f"{price} > 0 AND {price} < float('inf')")


def market_value(shares: str = "shares", price: str = "share_price") -> Column:
    """Multiply shares by price as doubles, regardless of the session's type coercion rules."""
    return expr(f"double({shares}) * double({price})")
