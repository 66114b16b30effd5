"""Exact rounding of ratios of integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num, den, decimals: int = 0) -> Column:
    """num / den rounded to ``decimals`` places, halves away from zero, as a
    double. Integer arithmetic decides the rounding, so a mean such as
    S / n rounds the same way in every engine."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    scale = 10 ** decimals
    n = num.cast("decimal(38,0)") * F.lit(scale)
    # Integral division: an ordinary quotient would itself be rounded first, up to a half at times.
    q = F.call_function("div", F.abs(n) * 2 + den, F.nullif(den * 2, F.lit(0)))
    return F.when(den != 0, (F.signum(n) * q / F.lit(scale)).cast("double"))
