"""Exact arithmetic on credits and grades, and strict integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
MAX_INTEGER = 2**31 - 1
CREDIT_SUM_TYPE = "decimal(16,2)"


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. Stricter than a cast, which also trims tabs and line breaks."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def whole(credits: Column) -> Column:
    """Round credits half up to an integer, as used by counters and limits."""
    return F.round(credits).cast("bigint")


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or sum, such as from an unmatched join or empty aggregate, with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two exact sums as doubles, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Compute the unrounded mean of a decimal column; ``avg`` would limit it to six decimal places."""
    return safe_divide(F.sum(value), count(value))
