"""Money arithmetic in integer cents, so that sums do not depend on aggregation order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    rint,
    try_multiply,
    zeroifnull,
)


def to_cents(amount_col: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents, treating null as 0."""
    return zeroifnull(rint(col(amount_col) * 100).cast("long"))


def prorate_floor(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute `floor(amount * weight / total_weight)` exactly, even when the product exceeds 64 bits.

    `total_weight` must be positive.
    """

    def floor_divide(product: Column) -> Column:
        return call_function("div", product, total_weight) - (
            product % total_weight < 0
        ).cast("int")

    # Decimal arithmetic is slow, so use it only as a fallback when the integer product overflows.
    decimal_product = amount.cast("decimal(19,0)") * weight.cast("decimal(19,0)")
    return coalesce(
        floor_divide(try_multiply(amount, weight)), floor_divide(decimal_product)
    )
