"""Small column helpers that keep pandas-style semantics inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``.

    Spark's ``bround`` works on the decimal expansion of the double and so
    disagrees with NumPy on values like 0.125000000001; ``rint`` on the scaled
    double matches NumPy and DuckDB's ``round_even``.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def floor_at(c: str | Column, low: float = 0.0) -> Column:
    """``max(x, low)`` that keeps nulls null (``greatest`` would turn null into ``low``)."""
    c = col(c)
    return F.when(c < low, F.lit(low)).otherwise(c)


def clip(c: str | Column, low: float, high: float) -> Column:
    """Null-preserving clip to ``[low, high]``."""
    c = col(c)
    return F.when(c < low, F.lit(float(low))).when(c > high, F.lit(float(high))).otherwise(c)


def norm_text(c: str | Column) -> Column:
    """Trim blanks and lower-case, for statuses and reasons typed by hand."""
    return F.lower(F.trim(col(c)))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null on a zero or null divisor (ANSI ``/`` raises)."""
    return F.try_divide(col(num), col(den))


def pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` with a null result when the divisor is zero."""
    return safe_div(col(num).cast("double") * F.lit(100.0), den)


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price",
                 discount: str = "discount_amount") -> Column:
    """Revenue of an order line: ``quantity * unit_price`` less its discount (null = 0)."""
    return (F.col(quantity) * F.col(unit_price)
            - F.coalesce(F.col(discount), F.lit(0.0)))


def sum_or_zero(c: str | Column) -> Column:
    """``sum`` that gives 0 instead of null when every value is null or there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def exact_sum(c: str | Column, scale: int = 6) -> Column:
    """Sum as fixed-point decimal, then back to double.

    Double sums depend on the order rows meet in, i.e. on partitioning, and can
    flip a rounded value or a quantile bin; a decimal sum is exact and
    order-independent. Values must fit 12 integer digits.
    """
    return F.sum(col(c).cast(f"decimal(18,{scale})")).cast("double")
