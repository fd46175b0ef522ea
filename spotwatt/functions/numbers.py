"""Column expressions for missing values, non-finite numbers and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, rint, try_divide, when
from pyspark.sql.types import DataType, DoubleType, FloatType


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return whether a value of the given type is null or NaN. The string 'NaN' does not count as missing."""
    if isinstance(data_type, DoubleType | FloatType):
        return value.isNull() | isnan(value)
    return value.isNull()


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal amount to whole hundredths, so it can be summed as a double without rounding error."""
    return rint(value.cast("double") * 100)


def mean_from_hundredths(total: Column, count: Column) -> Column:
    """Return the mean in original units from a sum of :func:`to_hundredths` values, or null if ``count`` is zero."""
    return try_divide(total, count * 100)


def deterministic_mean(value: Column) -> Column:
    """Aggregate two-decimal amounts into a mean that is bit-identical regardless of row order."""
    return mean_from_hundredths(F.sum(to_hundredths(value)), F.count(value))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is zero."""
    return F.round(try_divide(count.cast("decimal(19,0)") * 100, total), 2).cast(
        "double"
    )
