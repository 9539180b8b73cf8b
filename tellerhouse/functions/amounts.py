"""Parsing and aggregation of monetary amounts, which stay exact decimals from ingestion to reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_PATTERN = r"\A-?[0-9]++(?:[.,][0-9]++)?\z"
TOTAL_TYPE = "decimal(28,2)"


def normalize_decimal_comma(text: Column | str) -> Column:
    """Replace a decimal comma with a point, e.g. ``1046,40`` becomes ``1046.40``."""
    return F.replace(text, F.lit(","), F.lit("."))


def parse_amount(text: Column | str, scale: int = 2) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero.

    Returns null for any other format, even one a cast would accept (such as padding or exponents),
    and for amounts that exceed 18 digits of precision.
    """
    amount = normalize_decimal_comma(text).try_cast(f"decimal(18,{scale})")
    return F.when(F.rlike(text, F.lit(AMOUNT_PATTERN)), amount)


def total(amount: str, where: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if none match."""
    return F.expr(
        f"CAST(coalesce(sum(IF({where}, {amount}, NULL)), 0) AS {TOTAL_TYPE})"
    )
