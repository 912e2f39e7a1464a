"""Arithmetic helpers that behave the same under ANSI mode and in SQL engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# floor() yields a 64-bit integer; beyond 2**52 a double has no fraction left
# to round, so larger values pass through unchanged.
_EXACT_LIMIT = float(2**52)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places with halves going up (toward +inf).

    ``floor(x * 10^d + 0.5) / 10^d``: the same expression gives the same
    answer in Spark and in other SQL engines, unlike engine-specific
    ``round`` implementations. NULL stays NULL.
    """
    x = _col(c).cast(T.DoubleType())
    scale = float(10**digits)
    scaled = x * F.lit(scale)
    return (
        F.when(F.abs(scaled) < F.lit(_EXACT_LIMIT), F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale))
        .otherwise(x)
    )


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL on a zero or NULL divisor (never raises)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_diff(a: Column | str, b: Column | str) -> Column:
    """Percentage difference ``(a - b) / b * 100``; 0 when ``b`` is 0, NULL on NULL input."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.lit(0.0))
        .otherwise((a - b) / b * F.lit(100.0))
    )
