"""Exact money arithmetic: sums of prices as decimals, so that the order of rows never shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal price amounts; 16 integer digits are far beyond any price.
AMOUNT = "decimal(18,2)"


def amount(price) -> Column:
    """A double price as an exact two-decimal amount."""
    c = F.col(price) if isinstance(price, str) else price
    return c.cast(AMOUNT)


def amount_sum(price) -> Column:
    """Sum of prices as two-decimal amounts (NULL when no price)."""
    return F.sum(amount(price))


def price_sum(price) -> Column:
    """Sum of prices to the tenth decimal, for unit prices finer than a cent (NULL when no price)."""
    c = F.col(price) if isinstance(price, str) else price
    return F.sum(c.cast("decimal(28,10)"))
