"""Money arithmetic that stays decimal.

Money is ``decimal(20,4)``. Multiplying by a Python float would turn the
result into a double; the rate is a decimal literal instead, and the product
is cast back to the money type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 4)

# Share of the total payment that insurance covers.
INSURANCE_RATE = "0.7"


def insurance_share(total: Column | str, rate: str = INSURANCE_RATE) -> Column:
    """``rate`` times ``total`` as money; NULL stays NULL."""
    total = F.col(total) if isinstance(total, str) else total
    return (total * F.lit(Decimal(rate))).cast(MONEY)
