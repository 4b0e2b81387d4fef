"""Sales measures recomputed from price and quantity.

The supplied money columns of a receipt are never trusted: cost of goods,
tax, total, margin and gross income are recomputed in double precision, in a
fixed order, from ``unit_price`` and ``quantity`` at a tax rate given in
percent. Reports sum decimals rounded per row, so totals are exact and do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TAX_RATE = 5  # percent

MEASURE_COLUMNS = ["tax", "total", "cogs", "gross_margine_percentage", "gross_income"]

# Decimal types of the published mart, by column.
MART_DECIMALS = {
    "unit_price": "decimal(18,2)",
    "tax": "decimal(18,4)",
    "total": "decimal(18,4)",
    "cogs": "decimal(18,2)",
    "gross_margine_percentage": "decimal(18,10)",
    "gross_income": "decimal(18,4)",
    "rating": "decimal(18,1)",
}


def sales_measures(price: Column, quantity: Column, rate: float = DEFAULT_TAX_RATE) -> dict[str, Column]:
    """cogs, tax, total, margin and gross income of one receipt line.

    ``gross_margine_percentage`` keeps its historical spelling and is null
    when the total is 0.
    """
    cogs = price * quantity
    tax = price * quantity / 100 * rate
    total = cogs + tax
    margin = F.when(total != 0, (total - cogs) / total * 100)
    return {
        "cogs": cogs,
        "tax": tax,
        "total": total,
        "gross_margine_percentage": margin,
        "gross_income": tax,
    }


def to_decimal(c: Column, decimal_type: str) -> Column:
    """Round a double half away from zero into ``decimal_type``; null stays null.

    ``round`` on a double rounds half up on the decimal representation, so
    the cast that follows does not round again.
    """
    scale = int(decimal_type.split(",")[1].rstrip(")"))
    return F.round(c, scale).cast(decimal_type)
