"""Exact money arithmetic and the guarded ratios used by the KPI tables.

Amounts arrive as doubles holding whole cents.  Summing doubles depends on
the order rows meet in, so every money sum runs over ``DECIMAL(18,2)`` and is
cast back to double only after the final rounding.  Ratios divide the
unrounded exact sums and round half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Wide integer decimal for counts and seat totals inside exact ratios.
WHOLE = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """A double amount as an exact decimal of cents."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column (NULLs skipped, all-NULL gives NULL), still decimal."""
    return F.sum(cents(c))


def to_money(c: Column | str) -> Column:
    """Round an exact decimal half up to cents and publish it as a double."""
    return F.round(_col(c), 2).cast("double")


def ratio(n: Column | str, d: Column | str) -> Column:
    """``round(n / max(d, 1), 2)``: a zero denominator yields the numerator, not NULL."""
    den = F.greatest(_col(d).cast(WHOLE), F.lit(1).cast(WHOLE))
    return F.round(_col(n).cast("decimal(30,6)") / den, 2).cast("double")


def pct(n: Column | str, d: Column | str) -> Column:
    """``round(n / max(d, 1) * 100, 2)`` computed exactly."""
    den = F.greatest(_col(d).cast(WHOLE), F.lit(1).cast(WHOLE))
    return F.round(_col(n).cast("decimal(30,6)") * F.lit(100) / den, 2).cast("double")


def pct_plain(n: Column | str, d: Column | str) -> Column:
    """``round(n / d * 100, 2)`` computed exactly; NULL when ``d`` is 0 or NULL."""
    den = F.nullif(_col(d).cast(WHOLE), F.lit(0).cast(WHOLE))
    return F.round(_col(n).cast("decimal(30,6)") * F.lit(100) / den, 2).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of an integer or cent column that skips NULLs, rounded half up to 2 places."""
    total = F.sum(_col(c).cast("decimal(30,2)"))
    n = F.count(_col(c)).cast(WHOLE)
    return F.round(total / F.nullif(n, F.lit(0).cast(WHOLE)), 2).cast("double")
