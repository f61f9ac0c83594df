"""Column expressions for currency arithmetic.

Polls report amounts in copper. The store keeps whole gold and silver and discards the remaining
copper. Prices are doubles in gold, each computed with a single division of integers, so that equal
amounts always produce equal prices.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    pmod,
    rint,
    sign,
    try_divide,
    when,
)

COPPER_PER_SILVER = 100
SILVER_PER_GOLD = 100
COPPER_PER_GOLD = COPPER_PER_SILVER * SILVER_PER_GOLD


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide integers without floating-point rounding; null if the divisor is 0."""
    divisor = when(divisor != 0, divisor)
    is_rounded_up = sign(dividend % divisor) == -sign(divisor)
    return call_function("div", dividend, divisor) - is_rounded_up.cast("long")


def gold_part(copper_col: str) -> Column:
    """Return the whole gold component of a copper amount."""
    return floor_divide(col(copper_col), lit(COPPER_PER_GOLD))


def silver_part(copper_col: str) -> Column:
    """Return the whole silver component of a copper amount, excluding its gold component."""
    remainder = pmod(copper_col, lit(COPPER_PER_GOLD))
    return call_function("div", remainder, lit(COPPER_PER_SILVER)).cast("int")


def floating_point_silver_part(copper_col: str) -> Column:
    """Compute the silver component as floating-point loaders do: 2,900 copper gives 28, not 29."""
    gold = col(copper_col).cast("double") / COPPER_PER_GOLD
    return floor((gold - floor(gold)) * SILVER_PER_GOLD).cast("int")


def split_money(copper_col: str, prefix: str) -> list[Column]:
    """Split a copper amount into the stored ``<prefix>_gold`` and ``<prefix>_silver`` columns."""
    return [
        gold_part(copper_col).alias(f"{prefix}_gold"),
        silver_part(copper_col).alias(f"{prefix}_silver"),
    ]


def total_silver(prefix: str) -> Column:
    """Convert a stored amount to total silver; null if either component is null."""
    return col(f"{prefix}_gold").cast("long") * SILVER_PER_GOLD + col(
        f"{prefix}_silver"
    )


def to_gold(prefix: str) -> Column:
    """Convert a stored amount to a price in gold; null if either component is null."""
    return total_silver(prefix) / SILVER_PER_GOLD


def to_silver(price_col: str) -> Column:
    """Convert a price in gold to the nearest whole silver amount."""
    return rint(col(price_col) * SILVER_PER_GOLD).cast("long")


def copper_to_gold(copper_col: str) -> Column:
    """Convert a copper amount to a price in gold, rounded down to whole silver."""
    return floor_divide(col(copper_col), lit(COPPER_PER_SILVER)) / SILVER_PER_GOLD


def unit_price(
    price_col: str = "buyout_price", quantity_col: str = "quantity"
) -> Column:
    """Return the per-unit price of a stack; null if the quantity is 0 or null."""
    return try_divide(
        to_silver(price_col), col(quantity_col).cast("long") * SILVER_PER_GOLD
    )


def exact_unit_price(
    price_col: str = "buyout_price", quantity_col: str = "quantity"
) -> Column:
    """Return the unit price to 22 decimals, enough to compare any stacks with 32-bit quantities."""
    gold = (to_silver(price_col).cast("decimal(18, 0)") / SILVER_PER_GOLD).cast(
        "decimal(18, 2)"
    )
    return try_divide(gold, col(quantity_col).cast("decimal(19, 0)"))
