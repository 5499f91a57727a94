"""Numeric column helpers with the edge cases pinned down.

Spark runs with ANSI mode on, where a division by zero raises; these helpers
return null instead.  Rounding is half-to-even on the scaled value, which
matches NumPy and DuckDB's ``round_even`` on binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """``100 * num / den``, null when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double") * 100.0, _col(den).cast("double"))


def round_half_even(c, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def guarded_corr(x, y) -> Column:
    """Pearson correlation aggregate: null below two rows or for a constant input.

    Apply it to rows where both values are present; ``covar_samp`` is null
    below two rows and the division is null when a deviation is 0.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.covar_samp(xc, yc), F.stddev_samp(xc) * F.stddev_samp(yc))


def both_present(x, y) -> Column:
    return _col(x).isNotNull() & _col(y).isNotNull()


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def sum_or_zero(c) -> Column:
    """Sum that is 0 (not null) when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
