"""Expressions for safely comparing and summing monetary amounts that arrive as 32-bit floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, when


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(amount) < float("inf"), amount)


def cents(amount: Column) -> Column:
    """Convert a float amount to integer cents, rounding half away from zero.

    Return null if the result can't be represented as a bigint. A float times 100 is exact in a
    double, so no decimal arithmetic is needed.
    """
    scaled = finite_or_null(amount).cast("double") * 100
    return (scaled + signum(scaled) * 0.5).try_cast("bigint")
