"""Exact decimal arithmetic that returns null instead of raising on invalid input.

All rounding is HALF_UP (ties away from zero), whether or not the session is in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

from salesprep.schema import MONEY_TYPE

RATIO_SCALE = 6


def to_number(text: Column, kind: DecimalType = MONEY_TYPE) -> Column:
    """Parse plain decimal notation such as ``-3`` or ``12.60``; null for other text or overflow.

    Spark's built-in cast would also accept exponents, plus signs, padding and non-ASCII digits.
    """
    integer_digits = max(kind.precision - kind.scale, 1)
    pattern = rf"\A-?0*[0-9]{{1,{integer_digits}}}(?:[.][0-9]+)?\z"
    return when(text.rlike(pattern), text.try_cast(kind))


def round_to(number: Column, kind: DataType) -> Column:
    """Round and cast to a numeric type; null on overflow. A plain integer cast would truncate."""
    return (F.round(number) if isinstance(kind, IntegralType) else number).try_cast(
        kind
    )


def ratio(dividend: Column, divisor: Column, scale: int = RATIO_SCALE) -> Column:
    """Divide and round to ``scale`` decimal places; null if the divisor is zero."""
    return F.round(try_divide(dividend, divisor), scale)
