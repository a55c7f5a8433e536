"""Totals, means and ratios. Monetary values stay decimal, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import TOTAL_TYPE

ColumnOrName = Column | str


def total(amount: ColumnOrName) -> Column:
    """Sum amounts or partial totals, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts or partial totals, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def mean_from_totals(total_amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total by its count, rounding half-up to 6 decimal places and then to 2.

    Returns null if the count is zero or null. Unlike ``avg``, this works on pre-aggregated rows
    and never converts to double.
    """
    return F.round(F.try_divide(total_amount, count).cast("decimal(14,6)"), 2)


def mean_amount(amount: ColumnOrName) -> Column:
    """Average the non-null amounts, rounded as in :func:`mean_from_totals`."""
    return mean_from_totals(F.sum(amount), F.count(amount))


def mean_rating(rating: ColumnOrName) -> Column:
    """Average the non-null ratings, rounded half-up to 5 decimal places."""
    return F.try_divide(F.sum(rating), F.count(rating)).cast("decimal(7,5)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or ``denominator`` is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation, treating nulls as 0 and returning 0.0 if it is undefined.

    Constant input is detected by comparing min and max, because merging partial moments can
    produce a variance slightly above zero.
    """
    x, y = (F.coalesce(_as_double(column), F.lit(0.0)) for column in (x, y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, pearson).otherwise(0.0)


def _as_double(column: ColumnOrName) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
