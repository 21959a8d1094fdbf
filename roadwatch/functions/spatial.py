"""Grid cells over latitude and longitude."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def grid_coordinate(degrees: Column | str, decimals: int = 2) -> Column:
    """Centre of the ``10**-decimals`` degree cell holding the coordinate.

    Half-way values round away from zero, judged on the shortest decimal text
    of the double (78.445 gives 78.45), which is what ``round`` does.
    """
    c = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.round(c, decimals)
