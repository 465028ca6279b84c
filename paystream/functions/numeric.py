"""Numeric column helpers with exact edge-case behaviour.

Doubles of magnitude 2^52 or more are already whole, and a cast through a
64-bit integer would saturate them, so both roundings return them unchanged.
NaN and null pass through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def ceil_whole(x: Column) -> Column:
    """Smallest whole number not below ``x``, as a double (12.20 -> 13.0)."""
    safe = F.abs(x) < F.lit(TWO_POW_52)
    return F.when(F.isnan(x) | ~safe, x).otherwise(F.ceil(x).cast("double"))


def round_half_up_cents(x: Column) -> Column:
    """``floor(x * 100 + 0.5) / 100`` in double precision: halves go up.

    1.005 gives 1.0 (its double is just below 1.005) and -0.125 gives -0.12,
    unlike ``round(x, 2)``.  When ``x * 100`` reaches 2^52 in magnitude the
    value is returned unchanged.
    """
    scaled = x * F.lit(100.0)
    safe = F.abs(scaled) < F.lit(TWO_POW_52)
    rounded = F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(100.0)
    return F.when(F.isnan(x) | ~safe, x).otherwise(rounded)
