"""Currency conversion and reporting rules.

Fact tables store all amounts in colones (CRC), converted with the line's `fx_rate`. The source
populates that column with the USD rate regardless of currency, so reports use only CRC and USD.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

CURRENCY_COLUMNS = ("currency", "fx_rate")
PRICE_COLUMNS = ("unit_price", *CURRENCY_COLUMNS)
AMOUNT_COLUMNS = ("line_amount", *CURRENCY_COLUMNS)


def in_colones(column: str) -> Column:
    """Convert an amount to CRC for the fact tables, multiplying other currencies by `fx_rate`."""
    amount = col(column)
    return when(col("currency") == "CRC", amount).otherwise(amount * col("fx_rate"))


def reportable(column: str) -> Column:
    """Return an already converted amount as is if its conversion is reliable, otherwise null."""
    currency = col("currency")
    is_reliable = (currency == "CRC") | ((currency == "USD") & (col("fx_rate") > 0))
    return when(is_reliable, col(column))


def comparable_price() -> Column:
    """Return the reportable unit price if positive. Other prices are placeholders and yield null."""
    return when(col("unit_price") > 0, reportable("unit_price"))
