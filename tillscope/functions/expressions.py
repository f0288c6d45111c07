"""Scalar column expressions, all native Spark so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy does.

    The value is scaled by ``10**places`` as a double, rounded to the nearest
    integer with ties to even (``rint``), and scaled back.  This differs from
    Spark's ``round``/``bround``, which round the exact decimal expansion of the
    double.  Adding ``0.0`` turns a negative zero into ``0.0``.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct_change(before: str | Column, after: str | Column) -> Column:
    """``(after / before - 1) * 100``; null when ``before`` is 0 or either is null."""
    return (F.try_divide(_col(after).cast("double"), _col(before).cast("double")) - F.lit(1.0)) * F.lit(100.0)


def year_month(year: str | Column, month: str | Column) -> Column:
    """Unpadded ``year-month`` label such as ``2014-1``; for display, not sorting."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so aggregates skip it and comparisons fail as with null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def iso_weekday(c: str | Column) -> Column:
    """ISO day of the week of a date: Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + F.lit(1)
