"""Exact decimal arithmetic. Results are rounded once to 2 decimal places, half away from zero.

Doubles turn 23/160 into 14.37 % instead of 14.38 %, and Spark's decimal division and ``avg``
round to an intermediate scale first, which can cause double rounding errors.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemetrics.schemas import COMPUTED_PERCENT_TYPE

_OPERAND_TYPE = "decimal(32,2)"

# Exceeds the range of the result type, but still fits in a long when multiplied by 200.
_OVERFLOW_THRESHOLD = 2 * 10**16


def quotient(
    numerator: Column, denominator: Column, undefined: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or ``undefined`` for a null operand or zero denominator.

    Operands may have up to 2 decimal places. Truncating to a multiple of 0.005 keeps enough
    precision to round correctly. Overflow returns null regardless of ``undefined``.
    """
    estimate = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    scaled_quotient = F.call_function(
        "div", numerator.cast(_OPERAND_TYPE) * 200, denominator.cast(_OPERAND_TYPE)
    )
    return (
        F.when(estimate.isNull(), undefined)
        .when(F.abs(estimate) < _OVERFLOW_THRESHOLD, scaled_quotient * Decimal("0.005"))
        .try_cast(COMPUTED_PERCENT_TYPE)
    )


def percentage(part: Column, whole: Column, undefined: int | None = None) -> Column:
    """Compute ``100 * part / whole`` using :func:`quotient`."""
    return quotient(part.cast(_OPERAND_TYPE) * 100, whole, undefined)


def mean(column: str) -> Column:
    """Compute the mean of the non-null values in a decimal column."""
    return quotient(F.sum(column), F.count(column))
