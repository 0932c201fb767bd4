"""Equal-width bins whose centres sit on multiples of the width.

With b bins over [min, max] the width is w = (max - min) / (b - 1) and a
value x falls in bin k = ceil(x / w - 0.5), the right-closed interval
((k - 0.5) w, (k + 0.5) w] centred on k w.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_width(lo: float, hi: float, bins: int) -> float:
    return (hi - lo) / (bins - 1)


def bin_index(x: Column, width: float) -> Column:
    return F.ceil(x / F.lit(width) - F.lit(0.5)).cast("bigint")


def bin_index_value(x: float, width: float) -> int:
    """The same bin index computed on the driver for a scalar."""
    return int(math.ceil(x / width - 0.5))
