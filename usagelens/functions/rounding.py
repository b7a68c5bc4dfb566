"""Rounding that reproduces decimal rounding of a binary double.

Reports round ratios such as errors / uses to a few places from the exact value
of the double-precision quotient, halves away from zero.  3/80 is stored as
0.037499999999999998612..., so it rounds to 0.037, not 0.038.  Spark's `round`
works from the shortest decimal form of the double and would give 0.038.

The exact product `|q| * 10^places` is split into a double `p` and its rounding
error with Dekker's product (Veltkamp split), so the tie test below is exact
for every quotient small enough for a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1


def round_half_up_double(q: Column, places: int) -> Column:
    """Round the double `q` to `places` decimals from its exact binary value."""
    scale = float(10 ** places)
    a = F.abs(q)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    err = (a_hi * F.lit(scale) - p) + a_lo * F.lit(scale)
    whole = F.floor(p)
    frac = p - whole
    up = F.when(frac > 0.5, 1).when((frac == 0.5) & (err >= 0), 1).otherwise(0)
    magnitude = (whole + up) / F.lit(scale)
    return F.when(q < 0, -magnitude).otherwise(magnitude)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL denominator."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round_mean_half_up(total: Column, n: Column) -> Column:
    """round(total / n) with halves towards +infinity, in exact decimal arithmetic."""
    twice = (F.lit(2) * total + n).cast("decimal(38,0)")
    return F.when(n > 0, F.floor(twice / (F.lit(2) * n).cast("decimal(38,0)")).cast("long"))
