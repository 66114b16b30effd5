"""The dashboard's crowd label for a number of people inside."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def crowd_level(n, quiet_max: int = 15, moderate_max: int = 30) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n <= quiet_max, "Quiet").when(n <= moderate_max, "Moderate").otherwise("Crowded")


def crowd_color(n, quiet_max: int = 15, moderate_max: int = 30) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n <= quiet_max, "Green").when(n <= moderate_max, "Yellow").otherwise("Red")
